-- Child keys without a parent row, per relation of the HR warehouse.
SELECT 'hr.employee' AS child, 'deptno' AS child_key, 'hr.department' AS parent, 'deptno' AS parent_key,
       CAST(count(*) AS BIGINT) AS orphan_keys, CAST(coalesce(sum(n), 0) AS BIGINT) AS orphan_rows,
       CASE WHEN count(*) > 0 THEN 'FAIL' ELSE 'PASS' END AS integrity_check
FROM (SELECT deptno AS k, count(*) AS n FROM employee WHERE deptno IS NOT NULL GROUP BY deptno) ch
WHERE NOT EXISTS (SELECT 1 FROM department WHERE department.deptno = ch.k)
UNION ALL
SELECT 'hr.employee' AS child, 'manager_id' AS child_key, 'hr.employee' AS parent, 'empno' AS parent_key,
       CAST(count(*) AS BIGINT) AS orphan_keys, CAST(coalesce(sum(n), 0) AS BIGINT) AS orphan_rows,
       CASE WHEN count(*) > 0 THEN 'FAIL' ELSE 'PASS' END AS integrity_check
FROM (SELECT manager_id AS k, count(*) AS n FROM employee WHERE manager_id IS NOT NULL GROUP BY manager_id) ch
WHERE NOT EXISTS (SELECT 1 FROM employee WHERE employee.empno = ch.k)
UNION ALL
SELECT 'hr.department' AS child, 'manager_id' AS child_key, 'hr.employee' AS parent, 'empno' AS parent_key,
       CAST(count(*) AS BIGINT) AS orphan_keys, CAST(coalesce(sum(n), 0) AS BIGINT) AS orphan_rows,
       CASE WHEN count(*) > 0 THEN 'FAIL' ELSE 'PASS' END AS integrity_check
FROM (SELECT manager_id AS k, count(*) AS n FROM department WHERE manager_id IS NOT NULL GROUP BY manager_id) ch
WHERE NOT EXISTS (SELECT 1 FROM employee WHERE employee.empno = ch.k)
UNION ALL
SELECT 'hr.bonus' AS child, 'empno' AS child_key, 'hr.employee' AS parent, 'empno' AS parent_key,
       CAST(count(*) AS BIGINT) AS orphan_keys, CAST(coalesce(sum(n), 0) AS BIGINT) AS orphan_rows,
       CASE WHEN count(*) > 0 THEN 'FAIL' ELSE 'PASS' END AS integrity_check
FROM (SELECT empno AS k, count(*) AS n FROM bonus WHERE empno IS NOT NULL GROUP BY empno) ch
WHERE NOT EXISTS (SELECT 1 FROM employee WHERE employee.empno = ch.k)
