-- Numeric account columns with missing values as 0.
SELECT account_id, coalesce(employee_count, 0) AS employee_count, coalesce(branch_count, 0) AS branch_count, CASE WHEN annual_revenue_usd IS NULL OR isnan(annual_revenue_usd) THEN 0 ELSE annual_revenue_usd END AS annual_revenue_usd, coalesce(list_rank, 0) AS list_rank, CASE WHEN health_score IS NULL OR isnan(health_score) THEN 0 ELSE health_score END AS health_score, CASE WHEN adoption_score IS NULL OR isnan(adoption_score) THEN 0 ELSE adoption_score END AS adoption_score, coalesce(certified_staff, 0) AS certified_staff FROM account_profile
