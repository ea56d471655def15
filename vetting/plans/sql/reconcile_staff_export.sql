-- Set reconciliation of the CSV export against the JSON export.
WITH a AS (SELECT NULLIF(emp_no, '') AS emp_no, NULLIF(first_name, '') AS first_name, NULLIF(last_name, '') AS last_name, NULLIF(email, '') AS email, NULLIF(phone_number, '') AS phone_number, NULLIF(hire_date, '') AS hire_date, NULLIF(job_id, '') AS job_id, NULLIF(salary, '') AS salary, NULLIF(commission_pct, '') AS commission_pct, NULLIF(manager_id, '') AS manager_id, NULLIF(department_id, '') AS department_id FROM staff_csv),
b AS (SELECT CAST(employee_id AS VARCHAR) AS emp_no, NULLIF(first_name, '') AS first_name, NULLIF(last_name, '') AS last_name, NULLIF(email, '') AS email, NULLIF(phone_number, '') AS phone_number, NULLIF(hire_date, '') AS hire_date, NULLIF(job_id, '') AS job_id, CAST(salary AS VARCHAR) AS salary, NULLIF(commission_pct, '') AS commission_pct, NULLIF(manager_id, '') AS manager_id, CAST(department_id AS VARCHAR) AS department_id FROM staff_json),
amb AS (SELECT count(*) AS n FROM (SELECT * FROM a EXCEPT SELECT * FROM b)),
bma AS (SELECT count(*) AS n FROM (SELECT * FROM b EXCEPT SELECT * FROM a)),
diff AS (
  SELECT 0 AS i, 'emp_no' AS c,
         (SELECT count(*) FROM (SELECT emp_no FROM a EXCEPT SELECT emp_no FROM b))
       + (SELECT count(*) FROM (SELECT emp_no FROM b EXCEPT SELECT emp_no FROM a)) AS d
  UNION ALL
  SELECT 1 AS i, 'first_name' AS c,
         (SELECT count(*) FROM (SELECT first_name FROM a EXCEPT SELECT first_name FROM b))
       + (SELECT count(*) FROM (SELECT first_name FROM b EXCEPT SELECT first_name FROM a)) AS d
  UNION ALL
  SELECT 2 AS i, 'last_name' AS c,
         (SELECT count(*) FROM (SELECT last_name FROM a EXCEPT SELECT last_name FROM b))
       + (SELECT count(*) FROM (SELECT last_name FROM b EXCEPT SELECT last_name FROM a)) AS d
  UNION ALL
  SELECT 3 AS i, 'email' AS c,
         (SELECT count(*) FROM (SELECT email FROM a EXCEPT SELECT email FROM b))
       + (SELECT count(*) FROM (SELECT email FROM b EXCEPT SELECT email FROM a)) AS d
  UNION ALL
  SELECT 4 AS i, 'phone_number' AS c,
         (SELECT count(*) FROM (SELECT phone_number FROM a EXCEPT SELECT phone_number FROM b))
       + (SELECT count(*) FROM (SELECT phone_number FROM b EXCEPT SELECT phone_number FROM a)) AS d
  UNION ALL
  SELECT 5 AS i, 'hire_date' AS c,
         (SELECT count(*) FROM (SELECT hire_date FROM a EXCEPT SELECT hire_date FROM b))
       + (SELECT count(*) FROM (SELECT hire_date FROM b EXCEPT SELECT hire_date FROM a)) AS d
  UNION ALL
  SELECT 6 AS i, 'job_id' AS c,
         (SELECT count(*) FROM (SELECT job_id FROM a EXCEPT SELECT job_id FROM b))
       + (SELECT count(*) FROM (SELECT job_id FROM b EXCEPT SELECT job_id FROM a)) AS d
  UNION ALL
  SELECT 7 AS i, 'salary' AS c,
         (SELECT count(*) FROM (SELECT salary FROM a EXCEPT SELECT salary FROM b))
       + (SELECT count(*) FROM (SELECT salary FROM b EXCEPT SELECT salary FROM a)) AS d
  UNION ALL
  SELECT 8 AS i, 'commission_pct' AS c,
         (SELECT count(*) FROM (SELECT commission_pct FROM a EXCEPT SELECT commission_pct FROM b))
       + (SELECT count(*) FROM (SELECT commission_pct FROM b EXCEPT SELECT commission_pct FROM a)) AS d
  UNION ALL
  SELECT 9 AS i, 'manager_id' AS c,
         (SELECT count(*) FROM (SELECT manager_id FROM a EXCEPT SELECT manager_id FROM b))
       + (SELECT count(*) FROM (SELECT manager_id FROM b EXCEPT SELECT manager_id FROM a)) AS d
  UNION ALL
  SELECT 10 AS i, 'department_id' AS c,
         (SELECT count(*) FROM (SELECT department_id FROM a EXCEPT SELECT department_id FROM b))
       + (SELECT count(*) FROM (SELECT department_id FROM b EXCEPT SELECT department_id FROM a)) AS d
)
SELECT 'staff_csv' AS source, 'staff_json' AS target,
       CAST(amb.n AS BIGINT) AS a_minus_b, CASE WHEN amb.n > 0 THEN 'FAIL' ELSE 'PASS' END AS a_minus_b_result,
       CAST(bma.n AS BIGINT) AS b_minus_a, CASE WHEN bma.n > 0 THEN 'FAIL' ELSE 'PASS' END AS b_minus_a_result,
       coalesce((SELECT string_agg(c, ', ' ORDER BY i) FROM diff WHERE d > 0), '') AS diff_columns,
       TIMESTAMP '2026-07-01 12:00:00' AS run_date
FROM amb, bma
