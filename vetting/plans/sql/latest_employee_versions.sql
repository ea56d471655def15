-- The latest loaded_at version of each employee, with its number of versions.
SELECT empno, ename, sal, job, doj, deptno, manager_id, bonus, loaded_at, versions
FROM (SELECT *, row_number() OVER (PARTITION BY empno ORDER BY loaded_at DESC NULLS LAST, ename DESC NULLS LAST,
             sal DESC NULLS LAST, job DESC NULLS LAST, doj DESC NULLS LAST, deptno DESC NULLS LAST,
             manager_id DESC NULLS LAST, bonus DESC NULLS LAST) AS rn,
             count(*) OVER (PARTITION BY empno) AS versions
      FROM employee)
WHERE rn = 1
