-- Rows written per report section: one per employee column, one, one.
SELECT 'null_check' AS section, CAST(count(*) AS BIGINT) AS rows FROM information_schema.columns WHERE table_name = 'employee'
UNION ALL
SELECT 'duplicate_check', CAST(1 AS BIGINT)
UNION ALL
SELECT 'reconciliation', CAST(1 AS BIGINT)
