-- Null keys plus surplus rows of repeated keys, per table.
SELECT 'fico_bands' AS table_name, 'fico_band_id' AS column_name, 'primary_key' AS check_name,
       COUNT(*) - COUNT(DISTINCT fico_band_id) AS violations FROM fico_bands
UNION ALL SELECT 'decision_rules', 'rule_id', 'primary_key', COUNT(*) - COUNT(DISTINCT rule_id) FROM decision_rules
UNION ALL SELECT 'applicants', 'applicant_id', 'primary_key', COUNT(*) - COUNT(DISTINCT applicant_id) FROM applicants
UNION ALL SELECT 'applications', 'application_id', 'primary_key', COUNT(*) - COUNT(DISTINCT application_id) FROM applications
UNION ALL SELECT 'accounts', 'account_id', 'primary_key', COUNT(*) - COUNT(DISTINCT account_id) FROM accounts
UNION ALL SELECT 'account_snapshots', 'snapshot_id', 'primary_key', COUNT(*) - COUNT(DISTINCT snapshot_id) FROM account_snapshots
UNION ALL SELECT 'card_transactions', 'transaction_id', 'primary_key', COUNT(*) - COUNT(DISTINCT transaction_id) FROM card_transactions
