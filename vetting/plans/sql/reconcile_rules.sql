-- Every reconcile rule of the stored rule table as a set reconciliation of its columns.
SELECT * FROM (
WITH a AS (SELECT empno, ename, sal, job, doj, deptno, manager_id, bonus FROM employee),
b AS (SELECT empno AS empno, ename AS ename, sal AS sal, job AS job, doj AS doj, deptno AS deptno, manager_id AS manager_id, bonus AS bonus FROM employee_copy),
amb AS (SELECT count(*) AS n FROM (SELECT * FROM a EXCEPT SELECT * FROM b)),
bma AS (SELECT count(*) AS n FROM (SELECT * FROM b EXCEPT SELECT * FROM a)),
diff AS (
  SELECT 0 AS i, 'empno' AS c,
         (SELECT count(*) FROM (SELECT empno FROM a EXCEPT SELECT empno FROM b))
       + (SELECT count(*) FROM (SELECT empno FROM b EXCEPT SELECT empno FROM a)) AS d
  UNION ALL
  SELECT 1 AS i, 'ename' AS c,
         (SELECT count(*) FROM (SELECT ename FROM a EXCEPT SELECT ename FROM b))
       + (SELECT count(*) FROM (SELECT ename FROM b EXCEPT SELECT ename FROM a)) AS d
  UNION ALL
  SELECT 2 AS i, 'sal' AS c,
         (SELECT count(*) FROM (SELECT sal FROM a EXCEPT SELECT sal FROM b))
       + (SELECT count(*) FROM (SELECT sal FROM b EXCEPT SELECT sal FROM a)) AS d
  UNION ALL
  SELECT 3 AS i, 'job' AS c,
         (SELECT count(*) FROM (SELECT job FROM a EXCEPT SELECT job FROM b))
       + (SELECT count(*) FROM (SELECT job FROM b EXCEPT SELECT job FROM a)) AS d
  UNION ALL
  SELECT 4 AS i, 'doj' AS c,
         (SELECT count(*) FROM (SELECT doj FROM a EXCEPT SELECT doj FROM b))
       + (SELECT count(*) FROM (SELECT doj FROM b EXCEPT SELECT doj FROM a)) AS d
  UNION ALL
  SELECT 5 AS i, 'deptno' AS c,
         (SELECT count(*) FROM (SELECT deptno FROM a EXCEPT SELECT deptno FROM b))
       + (SELECT count(*) FROM (SELECT deptno FROM b EXCEPT SELECT deptno FROM a)) AS d
  UNION ALL
  SELECT 6 AS i, 'manager_id' AS c,
         (SELECT count(*) FROM (SELECT manager_id FROM a EXCEPT SELECT manager_id FROM b))
       + (SELECT count(*) FROM (SELECT manager_id FROM b EXCEPT SELECT manager_id FROM a)) AS d
  UNION ALL
  SELECT 7 AS i, 'bonus' AS c,
         (SELECT count(*) FROM (SELECT bonus FROM a EXCEPT SELECT bonus FROM b))
       + (SELECT count(*) FROM (SELECT bonus FROM b EXCEPT SELECT bonus FROM a)) AS d
)
SELECT 15 AS rule_id, (SELECT concat_ws('.', trim(s_schema_name), trim(s_tb_name)) FROM check_rules WHERE rule_id = 15) AS source, (SELECT concat_ws('.', trim(t_schema_name), trim(t_tb_name)) FROM check_rules WHERE rule_id = 15) AS target,
       CAST(amb.n AS BIGINT) AS a_minus_b, CASE WHEN amb.n > 0 THEN 'FAIL' ELSE 'PASS' END AS a_minus_b_result,
       CAST(bma.n AS BIGINT) AS b_minus_a, CASE WHEN bma.n > 0 THEN 'FAIL' ELSE 'PASS' END AS b_minus_a_result,
       coalesce((SELECT string_agg(c, ', ' ORDER BY i) FROM diff WHERE d > 0), '') AS diff_columns,
       TIMESTAMP '2026-07-01 12:00:00' AS run_date
FROM amb, bma
)
UNION ALL
SELECT * FROM (
WITH a AS (SELECT empno, sal FROM employee),
b AS (SELECT empno AS empno, sal AS sal FROM employee_copy),
amb AS (SELECT count(*) AS n FROM (SELECT * FROM a EXCEPT SELECT * FROM b)),
bma AS (SELECT count(*) AS n FROM (SELECT * FROM b EXCEPT SELECT * FROM a)),
diff AS (
  SELECT 0 AS i, 'empno' AS c,
         (SELECT count(*) FROM (SELECT empno FROM a EXCEPT SELECT empno FROM b))
       + (SELECT count(*) FROM (SELECT empno FROM b EXCEPT SELECT empno FROM a)) AS d
  UNION ALL
  SELECT 1 AS i, 'sal' AS c,
         (SELECT count(*) FROM (SELECT sal FROM a EXCEPT SELECT sal FROM b))
       + (SELECT count(*) FROM (SELECT sal FROM b EXCEPT SELECT sal FROM a)) AS d
)
SELECT 16 AS rule_id, (SELECT concat_ws('.', trim(s_schema_name), trim(s_tb_name)) FROM check_rules WHERE rule_id = 16) AS source, (SELECT concat_ws('.', trim(t_schema_name), trim(t_tb_name)) FROM check_rules WHERE rule_id = 16) AS target,
       CAST(amb.n AS BIGINT) AS a_minus_b, CASE WHEN amb.n > 0 THEN 'FAIL' ELSE 'PASS' END AS a_minus_b_result,
       CAST(bma.n AS BIGINT) AS b_minus_a, CASE WHEN bma.n > 0 THEN 'FAIL' ELSE 'PASS' END AS b_minus_a_result,
       coalesce((SELECT string_agg(c, ', ' ORDER BY i) FROM diff WHERE d > 0), '') AS diff_columns,
       TIMESTAMP '2026-07-01 12:00:00' AS run_date
FROM amb, bma
)
UNION ALL
SELECT * FROM (
WITH a AS (SELECT empno, bonus FROM employee),
b AS (SELECT empno AS empno, bonus AS bonus FROM bonus),
amb AS (SELECT count(*) AS n FROM (SELECT * FROM a EXCEPT SELECT * FROM b)),
bma AS (SELECT count(*) AS n FROM (SELECT * FROM b EXCEPT SELECT * FROM a)),
diff AS (
  SELECT 0 AS i, 'empno' AS c,
         (SELECT count(*) FROM (SELECT empno FROM a EXCEPT SELECT empno FROM b))
       + (SELECT count(*) FROM (SELECT empno FROM b EXCEPT SELECT empno FROM a)) AS d
  UNION ALL
  SELECT 1 AS i, 'bonus' AS c,
         (SELECT count(*) FROM (SELECT bonus FROM a EXCEPT SELECT bonus FROM b))
       + (SELECT count(*) FROM (SELECT bonus FROM b EXCEPT SELECT bonus FROM a)) AS d
)
SELECT 17 AS rule_id, (SELECT concat_ws('.', trim(s_schema_name), trim(s_tb_name)) FROM check_rules WHERE rule_id = 17) AS source, (SELECT concat_ws('.', trim(t_schema_name), trim(t_tb_name)) FROM check_rules WHERE rule_id = 17) AS target,
       CAST(amb.n AS BIGINT) AS a_minus_b, CASE WHEN amb.n > 0 THEN 'FAIL' ELSE 'PASS' END AS a_minus_b_result,
       CAST(bma.n AS BIGINT) AS b_minus_a, CASE WHEN bma.n > 0 THEN 'FAIL' ELSE 'PASS' END AS b_minus_a_result,
       coalesce((SELECT string_agg(c, ', ' ORDER BY i) FROM diff WHERE d > 0), '') AS diff_columns,
       TIMESTAMP '2026-07-01 12:00:00' AS run_date
FROM amb, bma
)
UNION ALL
SELECT * FROM (
WITH a AS (SELECT deptno FROM employee),
b AS (SELECT deptno AS deptno FROM department),
amb AS (SELECT count(*) AS n FROM (SELECT * FROM a EXCEPT SELECT * FROM b)),
bma AS (SELECT count(*) AS n FROM (SELECT * FROM b EXCEPT SELECT * FROM a)),
diff AS (
  SELECT 0 AS i, 'deptno' AS c,
         (SELECT count(*) FROM (SELECT deptno FROM a EXCEPT SELECT deptno FROM b))
       + (SELECT count(*) FROM (SELECT deptno FROM b EXCEPT SELECT deptno FROM a)) AS d
)
SELECT 18 AS rule_id, (SELECT concat_ws('.', trim(s_schema_name), trim(s_tb_name)) FROM check_rules WHERE rule_id = 18) AS source, (SELECT concat_ws('.', trim(t_schema_name), trim(t_tb_name)) FROM check_rules WHERE rule_id = 18) AS target,
       CAST(amb.n AS BIGINT) AS a_minus_b, CASE WHEN amb.n > 0 THEN 'FAIL' ELSE 'PASS' END AS a_minus_b_result,
       CAST(bma.n AS BIGINT) AS b_minus_a, CASE WHEN bma.n > 0 THEN 'FAIL' ELSE 'PASS' END AS b_minus_a_result,
       coalesce((SELECT string_agg(c, ', ' ORDER BY i) FROM diff WHERE d > 0), '') AS diff_columns,
       TIMESTAMP '2026-07-01 12:00:00' AS run_date
FROM amb, bma
)
UNION ALL
SELECT * FROM (
WITH a AS (SELECT ename, job FROM employee),
b AS (SELECT ename AS ename, job AS job FROM employee_copy),
amb AS (SELECT count(*) AS n FROM (SELECT * FROM a EXCEPT SELECT * FROM b)),
bma AS (SELECT count(*) AS n FROM (SELECT * FROM b EXCEPT SELECT * FROM a)),
diff AS (
  SELECT 0 AS i, 'ename' AS c,
         (SELECT count(*) FROM (SELECT ename FROM a EXCEPT SELECT ename FROM b))
       + (SELECT count(*) FROM (SELECT ename FROM b EXCEPT SELECT ename FROM a)) AS d
  UNION ALL
  SELECT 1 AS i, 'job' AS c,
         (SELECT count(*) FROM (SELECT job FROM a EXCEPT SELECT job FROM b))
       + (SELECT count(*) FROM (SELECT job FROM b EXCEPT SELECT job FROM a)) AS d
)
SELECT 19 AS rule_id, (SELECT concat_ws('.', trim(s_schema_name), trim(s_tb_name)) FROM check_rules WHERE rule_id = 19) AS source, (SELECT concat_ws('.', trim(t_schema_name), trim(t_tb_name)) FROM check_rules WHERE rule_id = 19) AS target,
       CAST(amb.n AS BIGINT) AS a_minus_b, CASE WHEN amb.n > 0 THEN 'FAIL' ELSE 'PASS' END AS a_minus_b_result,
       CAST(bma.n AS BIGINT) AS b_minus_a, CASE WHEN bma.n > 0 THEN 'FAIL' ELSE 'PASS' END AS b_minus_a_result,
       coalesce((SELECT string_agg(c, ', ' ORDER BY i) FROM diff WHERE d > 0), '') AS diff_columns,
       TIMESTAMP '2026-07-01 12:00:00' AS run_date
FROM amb, bma
)
