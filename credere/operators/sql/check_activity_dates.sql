-- Accounts with distinct transactions dated before the account opened.
WITH d AS (SELECT DISTINCT * FROM card_transactions)
SELECT c.account_id, c.origination_date, COUNT(*) AS early_transactions,
       MIN(d.transaction_date) AS earliest_transaction_date
FROM d JOIN accounts c ON d.account_id = c.account_id
WHERE d.transaction_date < c.origination_date
GROUP BY c.account_id, c.origination_date
