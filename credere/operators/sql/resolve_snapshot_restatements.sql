-- The latest load (highest snapshot id) of each account and date, with the number of rows it restates.
SELECT snapshot_id, account_id, snapshot_date, delinquency_status, days_past_due, balance,
       CAST(n - 1 AS INTEGER) AS restated_rows
FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY account_id, snapshot_date ORDER BY snapshot_id DESC) AS rn,
           COUNT(*) OVER (PARTITION BY account_id, snapshot_date) AS n
    FROM account_snapshots
)
WHERE rn = 1
