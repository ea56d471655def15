-- Employee with empty strings as NULL in its text columns.
SELECT empno, NULLIF(ename, '') AS ename, sal, NULLIF(job, '') AS job, doj, deptno, manager_id, bonus, loaded_at FROM employee
