-- Child rows whose non-null foreign key names no parent, per link.
SELECT 'applications' AS table_name, 'applicant_id' AS column_name, 'foreign_key' AS check_name,
       COUNT(*) AS violations
FROM applications c WHERE c.applicant_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM applicants p WHERE p.applicant_id = c.applicant_id)
UNION ALL
SELECT 'accounts', 'applicant_id', 'foreign_key', COUNT(*)
FROM accounts c WHERE c.applicant_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM applicants p WHERE p.applicant_id = c.applicant_id)
UNION ALL
SELECT 'account_snapshots', 'account_id', 'foreign_key', COUNT(*)
FROM account_snapshots c WHERE c.account_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM accounts p WHERE p.account_id = c.account_id)
UNION ALL
SELECT 'card_transactions', 'account_id', 'foreign_key', COUNT(*)
FROM card_transactions c WHERE c.account_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM accounts p WHERE p.account_id = c.account_id)
