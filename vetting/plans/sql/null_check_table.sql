-- NULLs in every employee_copy column with verdicts.
SELECT 'hr_copy' AS schema_name, 'employee_copy' AS table_name, 'empno' AS column_name,
       CASE WHEN count(*) FILTER (WHERE empno IS NULL) > 0 THEN 'FAIL' ELSE 'PASS' END AS null_check,
       CAST(count(*) FILTER (WHERE empno IS NULL) AS BIGINT) AS number_of_nulls, TIMESTAMP '2026-07-01 12:00:00' AS run_date FROM employee_copy
UNION ALL
SELECT 'hr_copy' AS schema_name, 'employee_copy' AS table_name, 'ename' AS column_name,
       CASE WHEN count(*) FILTER (WHERE ename IS NULL) > 0 THEN 'FAIL' ELSE 'PASS' END AS null_check,
       CAST(count(*) FILTER (WHERE ename IS NULL) AS BIGINT) AS number_of_nulls, TIMESTAMP '2026-07-01 12:00:00' AS run_date FROM employee_copy
UNION ALL
SELECT 'hr_copy' AS schema_name, 'employee_copy' AS table_name, 'sal' AS column_name,
       CASE WHEN count(*) FILTER (WHERE sal IS NULL) > 0 THEN 'FAIL' ELSE 'PASS' END AS null_check,
       CAST(count(*) FILTER (WHERE sal IS NULL) AS BIGINT) AS number_of_nulls, TIMESTAMP '2026-07-01 12:00:00' AS run_date FROM employee_copy
UNION ALL
SELECT 'hr_copy' AS schema_name, 'employee_copy' AS table_name, 'job' AS column_name,
       CASE WHEN count(*) FILTER (WHERE job IS NULL) > 0 THEN 'FAIL' ELSE 'PASS' END AS null_check,
       CAST(count(*) FILTER (WHERE job IS NULL) AS BIGINT) AS number_of_nulls, TIMESTAMP '2026-07-01 12:00:00' AS run_date FROM employee_copy
UNION ALL
SELECT 'hr_copy' AS schema_name, 'employee_copy' AS table_name, 'doj' AS column_name,
       CASE WHEN count(*) FILTER (WHERE doj IS NULL) > 0 THEN 'FAIL' ELSE 'PASS' END AS null_check,
       CAST(count(*) FILTER (WHERE doj IS NULL) AS BIGINT) AS number_of_nulls, TIMESTAMP '2026-07-01 12:00:00' AS run_date FROM employee_copy
UNION ALL
SELECT 'hr_copy' AS schema_name, 'employee_copy' AS table_name, 'deptno' AS column_name,
       CASE WHEN count(*) FILTER (WHERE deptno IS NULL) > 0 THEN 'FAIL' ELSE 'PASS' END AS null_check,
       CAST(count(*) FILTER (WHERE deptno IS NULL) AS BIGINT) AS number_of_nulls, TIMESTAMP '2026-07-01 12:00:00' AS run_date FROM employee_copy
UNION ALL
SELECT 'hr_copy' AS schema_name, 'employee_copy' AS table_name, 'manager_id' AS column_name,
       CASE WHEN count(*) FILTER (WHERE manager_id IS NULL) > 0 THEN 'FAIL' ELSE 'PASS' END AS null_check,
       CAST(count(*) FILTER (WHERE manager_id IS NULL) AS BIGINT) AS number_of_nulls, TIMESTAMP '2026-07-01 12:00:00' AS run_date FROM employee_copy
UNION ALL
SELECT 'hr_copy' AS schema_name, 'employee_copy' AS table_name, 'bonus' AS column_name,
       CASE WHEN count(*) FILTER (WHERE bonus IS NULL) > 0 THEN 'FAIL' ELSE 'PASS' END AS null_check,
       CAST(count(*) FILTER (WHERE bonus IS NULL) AS BIGINT) AS number_of_nulls, TIMESTAMP '2026-07-01 12:00:00' AS run_date FROM employee_copy
UNION ALL
SELECT 'hr_copy' AS schema_name, 'employee_copy' AS table_name, 'loaded_at' AS column_name,
       CASE WHEN count(*) FILTER (WHERE loaded_at IS NULL) > 0 THEN 'FAIL' ELSE 'PASS' END AS null_check,
       CAST(count(*) FILTER (WHERE loaded_at IS NULL) AS BIGINT) AS number_of_nulls, TIMESTAMP '2026-07-01 12:00:00' AS run_date FROM employee_copy
