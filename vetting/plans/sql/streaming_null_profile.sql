-- NULLs in every employee column with verdicts.
SELECT 'empno' AS column_name, CASE WHEN count(*) FILTER (WHERE empno IS NULL) > 0 THEN 'FAIL' ELSE 'PASS' END AS null_check,
       CAST(count(*) FILTER (WHERE empno IS NULL) AS BIGINT) AS number_of_nulls FROM employee
UNION ALL
SELECT 'ename' AS column_name, CASE WHEN count(*) FILTER (WHERE ename IS NULL) > 0 THEN 'FAIL' ELSE 'PASS' END AS null_check,
       CAST(count(*) FILTER (WHERE ename IS NULL) AS BIGINT) AS number_of_nulls FROM employee
UNION ALL
SELECT 'sal' AS column_name, CASE WHEN count(*) FILTER (WHERE sal IS NULL) > 0 THEN 'FAIL' ELSE 'PASS' END AS null_check,
       CAST(count(*) FILTER (WHERE sal IS NULL) AS BIGINT) AS number_of_nulls FROM employee
UNION ALL
SELECT 'job' AS column_name, CASE WHEN count(*) FILTER (WHERE job IS NULL) > 0 THEN 'FAIL' ELSE 'PASS' END AS null_check,
       CAST(count(*) FILTER (WHERE job IS NULL) AS BIGINT) AS number_of_nulls FROM employee
UNION ALL
SELECT 'doj' AS column_name, CASE WHEN count(*) FILTER (WHERE doj IS NULL) > 0 THEN 'FAIL' ELSE 'PASS' END AS null_check,
       CAST(count(*) FILTER (WHERE doj IS NULL) AS BIGINT) AS number_of_nulls FROM employee
UNION ALL
SELECT 'deptno' AS column_name, CASE WHEN count(*) FILTER (WHERE deptno IS NULL) > 0 THEN 'FAIL' ELSE 'PASS' END AS null_check,
       CAST(count(*) FILTER (WHERE deptno IS NULL) AS BIGINT) AS number_of_nulls FROM employee
UNION ALL
SELECT 'manager_id' AS column_name, CASE WHEN count(*) FILTER (WHERE manager_id IS NULL) > 0 THEN 'FAIL' ELSE 'PASS' END AS null_check,
       CAST(count(*) FILTER (WHERE manager_id IS NULL) AS BIGINT) AS number_of_nulls FROM employee
UNION ALL
SELECT 'bonus' AS column_name, CASE WHEN count(*) FILTER (WHERE bonus IS NULL) > 0 THEN 'FAIL' ELSE 'PASS' END AS null_check,
       CAST(count(*) FILTER (WHERE bonus IS NULL) AS BIGINT) AS number_of_nulls FROM employee
UNION ALL
SELECT 'loaded_at' AS column_name, CASE WHEN count(*) FILTER (WHERE loaded_at IS NULL) > 0 THEN 'FAIL' ELSE 'PASS' END AS null_check,
       CAST(count(*) FILTER (WHERE loaded_at IS NULL) AS BIGINT) AS number_of_nulls FROM employee
