-- Distinct row counts of employee and employee_copy.
WITH s AS (SELECT count(*) AS n FROM (SELECT DISTINCT empno, ename, sal, job, doj, deptno, manager_id, bonus, loaded_at FROM employee)),
t AS (SELECT count(*) AS n FROM (SELECT DISTINCT empno, ename, sal, job, doj, deptno, manager_id, bonus, loaded_at FROM employee_copy))
SELECT CAST(s.n AS BIGINT) AS source_distinct, CAST(t.n AS BIGINT) AS target_distinct,
       CASE WHEN s.n = t.n THEN 'PASS' ELSE 'FAIL' END AS record_count_check
FROM s, t
