-- Every null rule: NULL count and verdict per column of its table.
WITH r AS (SELECT rule_id, trim(schema_name) AS schema_name, trim(table_name) AS table_name
           FROM check_rules WHERE lower(trim(rule_kind)) = 'null'),
p AS (
  SELECT 'employee' AS tbl, 0 AS ordinal, 'empno' AS column_name, count(*) FILTER (WHERE empno IS NULL) AS n FROM employee
  UNION ALL
  SELECT 'employee' AS tbl, 1 AS ordinal, 'ename' AS column_name, count(*) FILTER (WHERE ename IS NULL) AS n FROM employee
  UNION ALL
  SELECT 'employee' AS tbl, 2 AS ordinal, 'sal' AS column_name, count(*) FILTER (WHERE sal IS NULL) AS n FROM employee
  UNION ALL
  SELECT 'employee' AS tbl, 3 AS ordinal, 'job' AS column_name, count(*) FILTER (WHERE job IS NULL) AS n FROM employee
  UNION ALL
  SELECT 'employee' AS tbl, 4 AS ordinal, 'doj' AS column_name, count(*) FILTER (WHERE doj IS NULL) AS n FROM employee
  UNION ALL
  SELECT 'employee' AS tbl, 5 AS ordinal, 'deptno' AS column_name, count(*) FILTER (WHERE deptno IS NULL) AS n FROM employee
  UNION ALL
  SELECT 'employee' AS tbl, 6 AS ordinal, 'manager_id' AS column_name, count(*) FILTER (WHERE manager_id IS NULL) AS n FROM employee
  UNION ALL
  SELECT 'employee' AS tbl, 7 AS ordinal, 'bonus' AS column_name, count(*) FILTER (WHERE bonus IS NULL) AS n FROM employee
  UNION ALL
  SELECT 'employee' AS tbl, 8 AS ordinal, 'loaded_at' AS column_name, count(*) FILTER (WHERE loaded_at IS NULL) AS n FROM employee
  UNION ALL
  SELECT 'employee_copy' AS tbl, 0 AS ordinal, 'empno' AS column_name, count(*) FILTER (WHERE empno IS NULL) AS n FROM employee_copy
  UNION ALL
  SELECT 'employee_copy' AS tbl, 1 AS ordinal, 'ename' AS column_name, count(*) FILTER (WHERE ename IS NULL) AS n FROM employee_copy
  UNION ALL
  SELECT 'employee_copy' AS tbl, 2 AS ordinal, 'sal' AS column_name, count(*) FILTER (WHERE sal IS NULL) AS n FROM employee_copy
  UNION ALL
  SELECT 'employee_copy' AS tbl, 3 AS ordinal, 'job' AS column_name, count(*) FILTER (WHERE job IS NULL) AS n FROM employee_copy
  UNION ALL
  SELECT 'employee_copy' AS tbl, 4 AS ordinal, 'doj' AS column_name, count(*) FILTER (WHERE doj IS NULL) AS n FROM employee_copy
  UNION ALL
  SELECT 'employee_copy' AS tbl, 5 AS ordinal, 'deptno' AS column_name, count(*) FILTER (WHERE deptno IS NULL) AS n FROM employee_copy
  UNION ALL
  SELECT 'employee_copy' AS tbl, 6 AS ordinal, 'manager_id' AS column_name, count(*) FILTER (WHERE manager_id IS NULL) AS n FROM employee_copy
  UNION ALL
  SELECT 'employee_copy' AS tbl, 7 AS ordinal, 'bonus' AS column_name, count(*) FILTER (WHERE bonus IS NULL) AS n FROM employee_copy
  UNION ALL
  SELECT 'employee_copy' AS tbl, 8 AS ordinal, 'loaded_at' AS column_name, count(*) FILTER (WHERE loaded_at IS NULL) AS n FROM employee_copy
  UNION ALL
  SELECT 'department' AS tbl, 0 AS ordinal, 'deptno' AS column_name, count(*) FILTER (WHERE deptno IS NULL) AS n FROM department
  UNION ALL
  SELECT 'department' AS tbl, 1 AS ordinal, 'dname' AS column_name, count(*) FILTER (WHERE dname IS NULL) AS n FROM department
  UNION ALL
  SELECT 'department' AS tbl, 2 AS ordinal, 'location' AS column_name, count(*) FILTER (WHERE location IS NULL) AS n FROM department
  UNION ALL
  SELECT 'department' AS tbl, 3 AS ordinal, 'manager_id' AS column_name, count(*) FILTER (WHERE manager_id IS NULL) AS n FROM department
  UNION ALL
  SELECT 'salgrade' AS tbl, 0 AS ordinal, 'grade' AS column_name, count(*) FILTER (WHERE grade IS NULL) AS n FROM salgrade
  UNION ALL
  SELECT 'salgrade' AS tbl, 1 AS ordinal, 'min_sal' AS column_name, count(*) FILTER (WHERE min_sal IS NULL) AS n FROM salgrade
  UNION ALL
  SELECT 'salgrade' AS tbl, 2 AS ordinal, 'max_sal' AS column_name, count(*) FILTER (WHERE max_sal IS NULL) AS n FROM salgrade
  UNION ALL
  SELECT 'bonus' AS tbl, 0 AS ordinal, 'empno' AS column_name, count(*) FILTER (WHERE empno IS NULL) AS n FROM bonus
  UNION ALL
  SELECT 'bonus' AS tbl, 1 AS ordinal, 'bonus' AS column_name, count(*) FILTER (WHERE bonus IS NULL) AS n FROM bonus
)
SELECT r.rule_id, r.schema_name, r.table_name, p.column_name, CASE WHEN p.n > 0 THEN 'FAIL' ELSE 'PASS' END AS null_check,
       CAST(p.n AS BIGINT) AS number_of_nulls, TIMESTAMP '2026-07-01 12:00:00' AS run_date
FROM r JOIN p ON lower(r.table_name) = p.tbl
