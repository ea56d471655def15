-- Employee rows without a NULL.
SELECT empno, ename, sal, job, doj, deptno, manager_id, bonus, loaded_at FROM employee WHERE NOT (empno IS NULL OR ename IS NULL OR sal IS NULL OR job IS NULL OR doj IS NULL OR deptno IS NULL OR manager_id IS NULL OR bonus IS NULL OR loaded_at IS NULL)
