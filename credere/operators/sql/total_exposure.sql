-- Account rows and total balance straight from the accounts table.
SELECT COUNT(*) AS account_count, CAST(SUM(current_balance) AS DECIMAL(24, 2)) AS total_exposure
FROM accounts
