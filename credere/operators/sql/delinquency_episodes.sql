-- Runs of delinquent months per account, numbered by the Current rows before them.
WITH resolved AS (
    SELECT account_id, snapshot_date, delinquency_status AS status FROM account_snapshots
    WHERE account_id IS NOT NULL
    QUALIFY ROW_NUMBER() OVER (PARTITION BY account_id, snapshot_date ORDER BY snapshot_id DESC) = 1
), usable AS (
    SELECT *, CASE status WHEN '30' THEN 1 WHEN '60' THEN 2 WHEN '90+' THEN 3 END AS severity
    FROM resolved WHERE status IN ('Current', '30', '60', '90+')
), late AS (
    SELECT l.*, (SELECT MAX(c.snapshot_date) FROM usable c
                 WHERE c.account_id = l.account_id AND c.status = 'Current' AND c.snapshot_date < l.snapshot_date) AS after_cure,
           (SELECT MIN(c.snapshot_date) FROM usable c
            WHERE c.account_id = l.account_id AND c.status = 'Current' AND c.snapshot_date > l.snapshot_date) AS cured_date
    FROM usable l WHERE l.status <> 'Current'
)
SELECT account_id, MIN(snapshot_date) AS start_date, MAX(snapshot_date) AS last_date, COUNT(*) AS months_reported,
       CASE MAX(severity) WHEN 1 THEN '30' WHEN 2 THEN '60' ELSE '90+' END AS worst_status, cured_date
FROM late GROUP BY account_id, after_cure, cured_date
