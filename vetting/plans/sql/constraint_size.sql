-- Row count of the account table.
SELECT 'hasSize' AS constraint, CAST(count(*) AS DOUBLE) AS metric_value, CASE WHEN coalesce(count(*) > 0, false) THEN 'Success' ELSE 'Failure' END AS constraint_status FROM account_profile
