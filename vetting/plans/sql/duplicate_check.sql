-- Rows of repeated empno groups in bonus.
WITH g AS (SELECT empno, count(*) AS n FROM bonus GROUP BY empno),
t AS (SELECT CAST(coalesce(sum(n) FILTER (WHERE n > 1), 0) AS BIGINT) AS d FROM g)
SELECT 'hr' AS schema_name, 'bonus' AS table_name, 'empno' AS column_name, CASE WHEN d > 0 THEN 'FAIL' ELSE 'PASS' END AS duplicate_check,
       d AS number_of_duplicates, TIMESTAMP '2026-07-01 12:00:00' AS run_date FROM t
