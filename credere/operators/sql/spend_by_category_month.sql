-- Per month and normalised category over distinct rows: rows, spend, refunds, distinct accounts.
WITH d AS (SELECT DISTINCT * FROM card_transactions)
SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS month,
       lower(regexp_replace(merchant_category, '^\s+|\s+$', '', 'g')) AS category,
       COUNT(*) AS transactions,
       CAST(COALESCE(SUM(CASE WHEN amount > 0 THEN amount END), 0) AS DECIMAL(24, 2)) AS spend,
       CAST(COALESCE(SUM(CASE WHEN amount < 0 THEN amount END), 0) AS DECIMAL(24, 2)) AS refunds,
       COUNT(DISTINCT account_id) AS accounts
FROM d GROUP BY 1, 2
