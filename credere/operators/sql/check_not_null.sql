-- Nulls in each required non-key column.
SELECT 'fico_bands' AS table_name, 'min_score' AS column_name, 'not_null' AS check_name,
       COUNT(*) - COUNT(min_score) AS violations FROM fico_bands
UNION ALL SELECT 'fico_bands', 'max_score', 'not_null', COUNT(*) - COUNT(max_score) FROM fico_bands
UNION ALL SELECT 'fico_bands', 'risk_tier', 'not_null', COUNT(*) - COUNT(risk_tier) FROM fico_bands
UNION ALL SELECT 'decision_rules', 'min_fico', 'not_null', COUNT(*) - COUNT(min_fico) FROM decision_rules
UNION ALL SELECT 'decision_rules', 'max_fico', 'not_null', COUNT(*) - COUNT(max_fico) FROM decision_rules
UNION ALL SELECT 'decision_rules', 'decision_outcome', 'not_null', COUNT(*) - COUNT(decision_outcome) FROM decision_rules
UNION ALL SELECT 'decision_rules', 'rule_version', 'not_null', COUNT(*) - COUNT(rule_version) FROM decision_rules
UNION ALL SELECT 'decision_rules', 'effective_date', 'not_null', COUNT(*) - COUNT(effective_date) FROM decision_rules
UNION ALL SELECT 'applications', 'application_date', 'not_null', COUNT(*) - COUNT(application_date) FROM applications
UNION ALL SELECT 'applications', 'fico_score', 'not_null', COUNT(*) - COUNT(fico_score) FROM applications
UNION ALL SELECT 'accounts', 'origination_date', 'not_null', COUNT(*) - COUNT(origination_date) FROM accounts
UNION ALL SELECT 'account_snapshots', 'snapshot_date', 'not_null', COUNT(*) - COUNT(snapshot_date) FROM account_snapshots
UNION ALL SELECT 'card_transactions', 'transaction_date', 'not_null', COUNT(*) - COUNT(transaction_date) FROM card_transactions
