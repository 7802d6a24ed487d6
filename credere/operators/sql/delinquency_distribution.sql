-- Rows per stored status at the latest date and their half-up share.
WITH l AS (
    SELECT * FROM account_snapshots WHERE snapshot_date = (SELECT MAX(snapshot_date) FROM account_snapshots)
), g AS (
    SELECT delinquency_status, COUNT(*) AS account_count FROM l GROUP BY delinquency_status
), t AS (SELECT *, SUM(account_count) OVER () AS total FROM g)
SELECT delinquency_status, account_count,
       CAST(CAST((20000 * account_count + total) // (2 * total) AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(5, 2))
           AS percentage_of_portfolio
FROM t
