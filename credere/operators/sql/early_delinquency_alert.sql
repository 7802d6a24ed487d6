-- First move from Current to 30 days past due within six months of the account's opening.
WITH resolved AS (
    SELECT * FROM account_snapshots
    QUALIFY ROW_NUMBER() OVER (PARTITION BY account_id, snapshot_date ORDER BY snapshot_id DESC) = 1
), moves AS (
    SELECT *, LAG(delinquency_status) OVER (PARTITION BY account_id ORDER BY snapshot_date) AS prior FROM resolved
), early AS (
    SELECT m.*, a.origination_date, CAST(DATE_DIFF('month', a.origination_date, m.snapshot_date) AS INT) AS months_on_book
    FROM moves m JOIN accounts a ON a.account_id = m.account_id
    WHERE m.prior = 'Current' AND m.delinquency_status = '30'
)
SELECT account_id, origination_date, snapshot_date AS alert_date, months_on_book, days_past_due, balance
FROM early WHERE months_on_book BETWEEN 0 AND 6
QUALIFY ROW_NUMBER() OVER (PARTITION BY account_id ORDER BY snapshot_date) = 1
