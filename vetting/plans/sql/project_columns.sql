-- Employee projected on sal, empno, ename.
SELECT sal, empno, ename FROM employee
