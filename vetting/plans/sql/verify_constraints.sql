-- The error-level account check, one row per constraint.
WITH m AS (
  SELECT 'hasSize' AS "constraint", CAST(count(*) AS DOUBLE) AS metric_value, count(*) > 0 AS passed FROM account_profile
  UNION ALL
  SELECT 'isComplete(account_id)', x, x = 1.0 FROM (SELECT CASE WHEN count(*) > 0 THEN count(account_id) / count(*) END AS x FROM account_profile)
  UNION ALL
  SELECT 'isUnique(account_id)', x, x = 1.0 FROM (SELECT CASE WHEN sum(n) > 0 THEN CAST(sum(n) FILTER (WHERE n = 1) AS DOUBLE) / sum(n) END AS x
                                                  FROM (SELECT account_id, count(*) AS n FROM account_profile WHERE account_id IS NOT NULL GROUP BY account_id))
  UNION ALL
  SELECT 'isContainedIn(distributor_flag)', x, x = 1.0 FROM (SELECT CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE distributor_flag IS NULL OR distributor_flag IN ('Y', 'N')) / count(*) END AS x FROM account_profile)
  UNION ALL
  SELECT 'isContainedIn(reseller_flag)', x, x = 1.0 FROM (SELECT CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE reseller_flag IS NULL OR reseller_flag IN ('Y', 'N')) / count(*) END AS x FROM account_profile)
),
s AS (SELECT bool_and(coalesce(passed, false)) AS ok FROM m)
SELECT 'Account Check' AS "check", 'Error' AS check_level, CASE WHEN s.ok THEN 'Success' ELSE 'Error' END AS check_status,
       m."constraint", CASE WHEN coalesce(passed, false) THEN 'Success' ELSE 'Failure' END AS constraint_status,
       CASE WHEN coalesce(passed, false) THEN ''
            ELSE 'metric ' || coalesce(CAST(metric_value AS VARCHAR), 'NULL (no rows)') || ' does not meet ' || m."constraint" END AS constraint_message
FROM m, s
