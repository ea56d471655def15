-- Repeated empno rows within employee and within employee_copy.
WITH s AS (SELECT coalesce(sum(n) FILTER (WHERE n > 1), 0) AS d FROM (SELECT empno, count(*) AS n FROM employee GROUP BY empno)),
t AS (SELECT coalesce(sum(n) FILTER (WHERE n > 1), 0) AS d FROM (SELECT empno, count(*) AS n FROM employee_copy GROUP BY empno))
SELECT CAST(s.d AS BIGINT) AS source_duplicates, CAST(t.d AS BIGINT) AS target_duplicates,
       CASE WHEN s.d = 0 AND t.d = 0 THEN 'PASS' ELSE 'FAIL' END AS duplicate_check FROM s, t
