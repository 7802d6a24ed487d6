-- Rows at the greatest snapshot date of the whole table.
SELECT * FROM account_snapshots WHERE snapshot_date = (SELECT MAX(snapshot_date) FROM account_snapshots)
