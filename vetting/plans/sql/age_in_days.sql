-- Whole days from each yyyy-MM-dd account date to 2026-07-01 12:00 UTC, floored.
SELECT account_id, CASE WHEN regexp_full_match(trim(customer_since), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(floor((epoch_us(TIMESTAMP '2026-07-01 12:00:00') - epoch_us(try_strptime(trim(customer_since), '%Y-%m-%d'))) / 86400000000.0) AS BIGINT) END AS customer_since, CASE WHEN regexp_full_match(trim(subscription_end), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(floor((epoch_us(TIMESTAMP '2026-07-01 12:00:00') - epoch_us(try_strptime(trim(subscription_end), '%Y-%m-%d'))) / 86400000000.0) AS BIGINT) END AS subscription_end, CASE WHEN regexp_full_match(trim(last_modified_at), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(floor((epoch_us(TIMESTAMP '2026-07-01 12:00:00') - epoch_us(try_strptime(trim(last_modified_at), '%Y-%m-%d'))) / 86400000000.0) AS BIGINT) END AS last_modified_at, CASE WHEN regexp_full_match(trim(renewal_until), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(floor((epoch_us(TIMESTAMP '2026-07-01 12:00:00') - epoch_us(try_strptime(trim(renewal_until), '%Y-%m-%d'))) / 86400000000.0) AS BIGINT) END AS renewal_until FROM account_profile
