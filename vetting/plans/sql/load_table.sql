-- Employee loaded into a new table, with its declared key checked.
SELECT 'hr.employee_loaded' AS table_name, CAST(sum(n) AS BIGINT) AS rows_loaded,
       CASE WHEN coalesce(sum(n) FILTER (WHERE n > 1), 0) > 0 THEN 'FAIL' ELSE 'PASS' END AS duplicate_check,
       CAST(coalesce(sum(n) FILTER (WHERE n > 1), 0) AS BIGINT) AS number_of_duplicates
FROM (SELECT empno, count(*) AS n FROM employee GROUP BY empno)
