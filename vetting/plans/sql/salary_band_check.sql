-- Employees per salary grade; NULL grade for salaries in no band.
SELECT s.grade, count(*) AS employees, min(e.sal) AS min_sal, max(e.sal) AS max_sal
FROM employee e LEFT JOIN salgrade s ON e.sal BETWEEN s.min_sal AND s.max_sal
WHERE e.sal IS NOT NULL
GROUP BY s.grade
