-- Moves between consecutive statuses and their half-up share of moves out of the prior status.
WITH r AS (
    SELECT delinquency_status,
           LAG(delinquency_status) OVER (PARTITION BY account_id ORDER BY snapshot_date, snapshot_id) AS prior_status
    FROM account_snapshots
), g AS (
    SELECT prior_status, delinquency_status, COUNT(*) AS transitions
    FROM r WHERE prior_status IS NOT NULL GROUP BY 1, 2
), t AS (SELECT *, SUM(transitions) OVER (PARTITION BY prior_status) AS total FROM g)
SELECT prior_status, delinquency_status, transitions,
       CAST(CAST((20000 * transitions + total) // (2 * total) AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(5, 2)) AS roll_rate_pct
FROM t
