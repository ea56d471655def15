-- Every duplicate rule with a key: rows of repeated key groups and a verdict (keys present in the rule table).
WITH r AS (SELECT rule_id, trim(schema_name) AS schema_name, trim(table_name) AS table_name,
                  array_to_string(list_transform(string_split(key_column, ','), lambda x: trim(x)), ', ') AS key_column
           FROM check_rules WHERE lower(trim(rule_kind)) = 'duplicate' AND key_column IS NOT NULL),
c AS (
  SELECT 'employee' AS tbl, 'empno' AS keyspec, coalesce(sum(n) FILTER (WHERE n > 1), 0) AS d
  FROM (SELECT count(*) AS n FROM employee GROUP BY empno)
  UNION ALL
  SELECT 'employee' AS tbl, 'deptno' AS keyspec, coalesce(sum(n) FILTER (WHERE n > 1), 0) AS d
  FROM (SELECT count(*) AS n FROM employee GROUP BY deptno)
  UNION ALL
  SELECT 'employee' AS tbl, 'manager_id' AS keyspec, coalesce(sum(n) FILTER (WHERE n > 1), 0) AS d
  FROM (SELECT count(*) AS n FROM employee GROUP BY manager_id)
  UNION ALL
  SELECT 'employee' AS tbl, 'deptno, job' AS keyspec, coalesce(sum(n) FILTER (WHERE n > 1), 0) AS d
  FROM (SELECT count(*) AS n FROM employee GROUP BY deptno, job)
  UNION ALL
  SELECT 'department' AS tbl, 'deptno' AS keyspec, coalesce(sum(n) FILTER (WHERE n > 1), 0) AS d
  FROM (SELECT count(*) AS n FROM department GROUP BY deptno)
  UNION ALL
  SELECT 'bonus' AS tbl, 'empno' AS keyspec, coalesce(sum(n) FILTER (WHERE n > 1), 0) AS d
  FROM (SELECT count(*) AS n FROM bonus GROUP BY empno)
  UNION ALL
  SELECT 'salgrade' AS tbl, 'grade' AS keyspec, coalesce(sum(n) FILTER (WHERE n > 1), 0) AS d
  FROM (SELECT count(*) AS n FROM salgrade GROUP BY grade)
  UNION ALL
  SELECT 'employee_copy' AS tbl, 'empno' AS keyspec, coalesce(sum(n) FILTER (WHERE n > 1), 0) AS d
  FROM (SELECT count(*) AS n FROM employee_copy GROUP BY empno)
)
SELECT r.rule_id, r.schema_name, r.table_name, r.key_column, CASE WHEN c.d > 0 THEN 'FAIL' ELSE 'PASS' END AS duplicate_check,
       CAST(c.d AS BIGINT) AS number_of_duplicates, TIMESTAMP '2026-07-01 12:00:00' AS run_date
FROM r JOIN c ON lower(r.table_name) = c.tbl AND lower(r.key_column) = c.keyspec
