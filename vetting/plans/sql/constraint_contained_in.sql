-- Share of accounts whose reseller flag is NULL, Y or N.
SELECT 'isContainedIn(reseller_flag)' AS constraint, m AS metric_value, CASE WHEN coalesce(m = 1.0, false) THEN 'Success' ELSE 'Failure' END AS constraint_status
FROM (SELECT CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE reseller_flag IS NULL OR reseller_flag IN ('Y', 'N')) / count(*) END AS m FROM account_profile)
