-- Rows holding a NULL in either export.
WITH s AS (SELECT count(*) FILTER (WHERE emp_no IS NULL OR first_name IS NULL OR last_name IS NULL OR email IS NULL OR phone_number IS NULL OR hire_date IS NULL OR job_id IS NULL OR salary IS NULL OR commission_pct IS NULL OR manager_id IS NULL OR department_id IS NULL) AS n FROM staff_csv),
t AS (SELECT count(*) FILTER (WHERE commission_pct IS NULL OR department_id IS NULL OR email IS NULL OR employee_id IS NULL OR first_name IS NULL OR hire_date IS NULL OR job_id IS NULL OR last_name IS NULL OR manager_id IS NULL OR phone_number IS NULL OR salary IS NULL) AS n FROM staff_json)
SELECT CAST(s.n AS BIGINT) AS source_null_rows, CAST(t.n AS BIGINT) AS target_null_rows,
       CASE WHEN s.n = 0 AND t.n = 0 THEN 'PASS' ELSE 'FAIL' END AS null_check FROM s, t
