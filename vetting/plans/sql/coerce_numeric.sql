-- Numbers held as text, parsed only when they are plain decimals.
SELECT account_id, CASE WHEN regexp_full_match(trim(renewal_value_usd), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(renewal_value_usd) AS DOUBLE) END AS renewal_value_usd, CASE WHEN regexp_full_match(trim(open_cases), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(open_cases) AS DOUBLE) END AS open_cases FROM account_profile
