-- Share of non-NULL empno rows whose value occurs once.
SELECT 'isUnique(empno)' AS constraint, m AS metric_value, CASE WHEN coalesce(m = 1.0, false) THEN 'Success' ELSE 'Failure' END AS constraint_status
FROM (SELECT CASE WHEN sum(n) > 0 THEN CAST(sum(n) FILTER (WHERE n = 1) AS DOUBLE) / sum(n) END AS m
      FROM (SELECT empno, count(*) AS n FROM employee WHERE empno IS NOT NULL GROUP BY empno))
