-- Columns of employee in stored order.
SELECT CAST(ordinal_position AS INTEGER) AS ordinal, column_name FROM information_schema.columns WHERE table_name = 'employee'
