-- Dense 1-based rank of each distinct transaction id.
SELECT transaction_id, ROW_NUMBER() OVER (ORDER BY transaction_id) AS dense_id
FROM (SELECT DISTINCT transaction_id FROM card_transactions WHERE transaction_id IS NOT NULL)
