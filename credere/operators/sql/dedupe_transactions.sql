-- One row per distinct transaction row.
SELECT DISTINCT * FROM card_transactions
