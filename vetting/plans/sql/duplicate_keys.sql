-- Employee numbers on more than one row.
SELECT empno, count(*) AS count FROM employee GROUP BY empno HAVING count(*) > 1
