-- Share of accounts with an employee count.
SELECT 'isComplete(employee_count)' AS constraint, m AS metric_value, CASE WHEN coalesce(m = 1.0, false) THEN 'Success' ELSE 'Failure' END AS constraint_status
FROM (SELECT CASE WHEN count(*) > 0 THEN count(employee_count) / count(*) END AS m FROM account_profile)
