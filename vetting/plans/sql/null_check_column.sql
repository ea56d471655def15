-- NULLs in employee.bonus with a verdict.
SELECT 'hr' AS schema_name, 'employee' AS table_name, 'bonus' AS column_name,
       CASE WHEN count(*) FILTER (WHERE bonus IS NULL) > 0 THEN 'FAIL' ELSE 'PASS' END AS null_check,
       CAST(count(*) FILTER (WHERE bonus IS NULL) AS BIGINT) AS number_of_nulls, TIMESTAMP '2026-07-01 12:00:00' AS run_date FROM employee
