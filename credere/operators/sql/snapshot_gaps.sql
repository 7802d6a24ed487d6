-- Months without a row strictly between an account's first and last reported month.
WITH m AS (
    SELECT DISTINCT account_id, CAST(date_trunc('month', snapshot_date) AS DATE) AS month
    FROM account_snapshots WHERE account_id IS NOT NULL
), s AS (
    SELECT account_id, MIN(month) AS first_month, MAX(month) AS last_month FROM m GROUP BY account_id
), grid AS (
    SELECT s.account_id, CAST(g.month AS DATE) AS missing_month
    FROM s, LATERAL (SELECT UNNEST(generate_series(s.first_month, s.last_month, INTERVAL 1 MONTH)) AS month) g
)
SELECT grid.account_id, grid.missing_month
FROM grid
LEFT JOIN m ON m.account_id = grid.account_id AND m.month = grid.missing_month
WHERE m.account_id IS NULL
