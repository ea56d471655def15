-- Columns whose sets of distinct values differ between employee and employee_copy.
WITH a AS (SELECT empno, ename, sal, job, doj, deptno, manager_id, bonus, loaded_at FROM employee), b AS (SELECT empno, ename, sal, job, doj, deptno, manager_id, bonus, loaded_at FROM employee_copy),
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
  UNION ALL
  SELECT 8 AS i, 'loaded_at' AS c,
         (SELECT count(*) FROM (SELECT loaded_at FROM a EXCEPT SELECT loaded_at FROM b))
       + (SELECT count(*) FROM (SELECT loaded_at FROM b EXCEPT SELECT loaded_at FROM a)) AS d
)
SELECT coalesce((SELECT string_agg(c, ', ' ORDER BY i) FROM diff WHERE d > 0), '') AS diff_columns
