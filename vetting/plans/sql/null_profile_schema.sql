-- NULL counts of every column of the hr tables.
SELECT 'employee' AS table_name, 'empno' AS column_name, CAST(count(*) FILTER (WHERE empno IS NULL) AS BIGINT) AS number_of_nulls FROM employee
UNION ALL
SELECT 'employee' AS table_name, 'ename' AS column_name, CAST(count(*) FILTER (WHERE ename IS NULL) AS BIGINT) AS number_of_nulls FROM employee
UNION ALL
SELECT 'employee' AS table_name, 'sal' AS column_name, CAST(count(*) FILTER (WHERE sal IS NULL) AS BIGINT) AS number_of_nulls FROM employee
UNION ALL
SELECT 'employee' AS table_name, 'job' AS column_name, CAST(count(*) FILTER (WHERE job IS NULL) AS BIGINT) AS number_of_nulls FROM employee
UNION ALL
SELECT 'employee' AS table_name, 'doj' AS column_name, CAST(count(*) FILTER (WHERE doj IS NULL) AS BIGINT) AS number_of_nulls FROM employee
UNION ALL
SELECT 'employee' AS table_name, 'deptno' AS column_name, CAST(count(*) FILTER (WHERE deptno IS NULL) AS BIGINT) AS number_of_nulls FROM employee
UNION ALL
SELECT 'employee' AS table_name, 'manager_id' AS column_name, CAST(count(*) FILTER (WHERE manager_id IS NULL) AS BIGINT) AS number_of_nulls FROM employee
UNION ALL
SELECT 'employee' AS table_name, 'bonus' AS column_name, CAST(count(*) FILTER (WHERE bonus IS NULL) AS BIGINT) AS number_of_nulls FROM employee
UNION ALL
SELECT 'employee' AS table_name, 'loaded_at' AS column_name, CAST(count(*) FILTER (WHERE loaded_at IS NULL) AS BIGINT) AS number_of_nulls FROM employee
UNION ALL
SELECT 'department' AS table_name, 'deptno' AS column_name, CAST(count(*) FILTER (WHERE deptno IS NULL) AS BIGINT) AS number_of_nulls FROM department
UNION ALL
SELECT 'department' AS table_name, 'dname' AS column_name, CAST(count(*) FILTER (WHERE dname IS NULL) AS BIGINT) AS number_of_nulls FROM department
UNION ALL
SELECT 'department' AS table_name, 'location' AS column_name, CAST(count(*) FILTER (WHERE location IS NULL) AS BIGINT) AS number_of_nulls FROM department
UNION ALL
SELECT 'department' AS table_name, 'manager_id' AS column_name, CAST(count(*) FILTER (WHERE manager_id IS NULL) AS BIGINT) AS number_of_nulls FROM department
UNION ALL
SELECT 'salgrade' AS table_name, 'grade' AS column_name, CAST(count(*) FILTER (WHERE grade IS NULL) AS BIGINT) AS number_of_nulls FROM salgrade
UNION ALL
SELECT 'salgrade' AS table_name, 'min_sal' AS column_name, CAST(count(*) FILTER (WHERE min_sal IS NULL) AS BIGINT) AS number_of_nulls FROM salgrade
UNION ALL
SELECT 'salgrade' AS table_name, 'max_sal' AS column_name, CAST(count(*) FILTER (WHERE max_sal IS NULL) AS BIGINT) AS number_of_nulls FROM salgrade
UNION ALL
SELECT 'bonus' AS table_name, 'empno' AS column_name, CAST(count(*) FILTER (WHERE empno IS NULL) AS BIGINT) AS number_of_nulls FROM bonus
UNION ALL
SELECT 'bonus' AS table_name, 'bonus' AS column_name, CAST(count(*) FILTER (WHERE bonus IS NULL) AS BIGINT) AS number_of_nulls FROM bonus
