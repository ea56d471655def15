-- Distinct employee rows equal to no employee_copy row.
SELECT empno, ename, sal, job, doj, deptno, manager_id, bonus, loaded_at FROM employee EXCEPT SELECT empno, ename, sal, job, doj, deptno, manager_id, bonus, loaded_at FROM employee_copy
