-- Each snapshot row with the previous row's status of the same account (by date, then snapshot id).
SELECT snapshot_id, account_id, snapshot_date, delinquency_status,
       LAG(delinquency_status) OVER (PARTITION BY account_id ORDER BY snapshot_date, snapshot_id) AS prior_status
FROM account_snapshots
