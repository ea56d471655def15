-- Row-by-row reconciliation in (empno, other columns) order; NULL never matches.
WITH a AS (SELECT row_number() OVER (ORDER BY empno ASC NULLS FIRST, ename ASC NULLS FIRST, sal ASC NULLS FIRST, job ASC NULLS FIRST, doj ASC NULLS FIRST, deptno ASC NULLS FIRST, manager_id ASC NULLS FIRST, bonus ASC NULLS FIRST, loaded_at ASC NULLS FIRST) AS pos, empno, ename, sal, job, doj, deptno, manager_id, bonus, loaded_at FROM employee),
b AS (SELECT row_number() OVER (ORDER BY empno ASC NULLS FIRST, ename ASC NULLS FIRST, sal ASC NULLS FIRST, job ASC NULLS FIRST, doj ASC NULLS FIRST, deptno ASC NULLS FIRST, manager_id ASC NULLS FIRST, bonus ASC NULLS FIRST, loaded_at ASC NULLS FIRST) AS pos, empno, ename, sal, job, doj, deptno, manager_id, bonus, loaded_at FROM employee_copy),
j AS (
SELECT a.pos AS pa, b.pos AS pb, (a.pos IS NOT NULL AND b.pos IS NOT NULL) AS both_sides,
       coalesce(a.empno = b.empno, false) AS e0,
       coalesce(a.ename = b.ename, false) AS e1,
       coalesce(a.sal = b.sal, false) AS e2,
       coalesce(a.job = b.job, false) AS e3,
       coalesce(a.doj = b.doj, false) AS e4,
       coalesce(a.deptno = b.deptno, false) AS e5,
       coalesce(a.manager_id = b.manager_id, false) AS e6,
       coalesce(a.bonus = b.bonus, false) AS e7,
       coalesce(a.loaded_at = b.loaded_at, false) AS e8
FROM a FULL OUTER JOIN b ON a.pos = b.pos),
m AS (SELECT pa, pb, both_sides AND e0 AND e1 AND e2 AND e3 AND e4 AND e5 AND e6 AND e7 AND e8 AS matched FROM j),
counts AS (SELECT count(*) FILTER (WHERE pa IS NOT NULL AND NOT matched) AS amb,
                  count(*) FILTER (WHERE pb IS NOT NULL AND NOT matched) AS bma FROM m),
diff AS (
  SELECT 0 AS i, 'empno' AS c, bool_or(both_sides AND NOT e0) AS d FROM j
  UNION ALL
  SELECT 1 AS i, 'ename' AS c, bool_or(both_sides AND NOT e1) AS d FROM j
  UNION ALL
  SELECT 2 AS i, 'sal' AS c, bool_or(both_sides AND NOT e2) AS d FROM j
  UNION ALL
  SELECT 3 AS i, 'job' AS c, bool_or(both_sides AND NOT e3) AS d FROM j
  UNION ALL
  SELECT 4 AS i, 'doj' AS c, bool_or(both_sides AND NOT e4) AS d FROM j
  UNION ALL
  SELECT 5 AS i, 'deptno' AS c, bool_or(both_sides AND NOT e5) AS d FROM j
  UNION ALL
  SELECT 6 AS i, 'manager_id' AS c, bool_or(both_sides AND NOT e6) AS d FROM j
  UNION ALL
  SELECT 7 AS i, 'bonus' AS c, bool_or(both_sides AND NOT e7) AS d FROM j
  UNION ALL
  SELECT 8 AS i, 'loaded_at' AS c, bool_or(both_sides AND NOT e8) AS d FROM j
)
SELECT 'hr.employee' AS source, 'hr_copy.employee_copy' AS target,
       CAST(amb AS BIGINT) AS a_minus_b, CASE WHEN amb > 0 THEN 'FAIL' ELSE 'PASS' END AS a_minus_b_result,
       CAST(bma AS BIGINT) AS b_minus_a, CASE WHEN bma > 0 THEN 'FAIL' ELSE 'PASS' END AS b_minus_a_result,
       coalesce((SELECT string_agg(c, ', ' ORDER BY i) FROM diff WHERE d), '') AS diff_columns,
       TIMESTAMP '2026-07-01 12:00:00' AS run_date
FROM counts
