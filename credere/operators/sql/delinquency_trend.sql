-- Rows, balance and half-up share per snapshot date and stored status.
WITH g AS (
    SELECT snapshot_date, delinquency_status, COUNT(*) AS account_count,
           CAST(SUM(balance) AS DECIMAL(24, 2)) AS total_balance
    FROM account_snapshots GROUP BY 1, 2
), t AS (SELECT *, SUM(account_count) OVER (PARTITION BY snapshot_date) AS total FROM g)
SELECT snapshot_date, delinquency_status, account_count, total_balance,
       CAST(CAST((20000 * account_count + total) // (2 * total) AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(5, 2))
           AS percentage_of_portfolio
FROM t
