-- Accounts without a row at the latest snapshot date, with their last date and months behind.
WITH d AS (SELECT MAX(snapshot_date) AS latest FROM account_snapshots),
last AS (SELECT account_id, MAX(snapshot_date) AS last_snapshot_date FROM account_snapshots GROUP BY account_id)
SELECT c.account_id, c.origination_date, l.last_snapshot_date,
       CAST((year(d.latest) * 12 + month(d.latest)) - (year(l.last_snapshot_date) * 12 + month(l.last_snapshot_date))
            AS INTEGER) AS months_behind
FROM accounts c
CROSS JOIN d
LEFT JOIN last l ON c.account_id = l.account_id
WHERE c.account_id IS NOT NULL AND (l.last_snapshot_date IS NULL OR l.last_snapshot_date < d.latest)
