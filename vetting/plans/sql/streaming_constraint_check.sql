-- The warning-level capture check, one row per constraint.
WITH m AS (
  SELECT 'hasSize' AS "constraint", CAST(count(*) AS DOUBLE) AS metric_value, count(*) > 0 AS passed FROM page_loads
  UNION ALL
  SELECT 'isComplete(url)', x, x = 1.0 FROM (SELECT CASE WHEN count(*) > 0 THEN count(url) / count(*) END AS x FROM page_loads)
  UNION ALL
  SELECT 'isComplete(navigation)', x, x = 1.0 FROM (SELECT CASE WHEN count(*) > 0 THEN count(navigation) / count(*) END AS x FROM page_loads)
  UNION ALL
  SELECT 'isUnique(capture_id)', x, x = 1.0 FROM (SELECT CASE WHEN sum(n) > 0 THEN CAST(sum(n) FILTER (WHERE n = 1) AS DOUBLE) / sum(n) END AS x
                                                  FROM (SELECT capture_id, count(*) AS n FROM page_loads WHERE capture_id IS NOT NULL GROUP BY capture_id))
),
s AS (SELECT bool_and(coalesce(passed, false)) AS ok FROM m)
SELECT 'Capture Check' AS "check", 'Warning' AS check_level, CASE WHEN s.ok THEN 'Success' ELSE 'Warning' END AS check_status,
       m."constraint", CASE WHEN coalesce(passed, false) THEN 'Success' ELSE 'Failure' END AS constraint_status,
       CASE WHEN coalesce(passed, false) THEN ''
            ELSE 'metric ' || coalesce(CAST(metric_value AS VARCHAR), 'NULL (no rows)') || ' does not meet ' || m."constraint" END AS constraint_message
FROM m, s
