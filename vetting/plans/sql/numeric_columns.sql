-- Numeric account columns.
SELECT account_id, employee_count, branch_count, annual_revenue_usd, list_rank, health_score, adoption_score, certified_staff FROM account_profile
