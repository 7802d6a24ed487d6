-- One row per applicant from separately aggregated applications, accounts, snapshots and transactions.
WITH latest AS (
    SELECT *, COUNT(*) OVER (PARTITION BY applicant_id) AS n FROM applications WHERE applicant_id IS NOT NULL
    QUALIFY ROW_NUMBER() OVER (PARTITION BY applicant_id ORDER BY application_date DESC, application_id DESC) = 1
), status AS (
    SELECT account_id, CASE delinquency_status WHEN 'Current' THEN 0 WHEN '30' THEN 1 WHEN '60' THEN 2 WHEN '90+' THEN 3 END AS severity
    FROM account_snapshots
    QUALIFY ROW_NUMBER() OVER (PARTITION BY account_id ORDER BY snapshot_date DESC, snapshot_id DESC) = 1
), activity AS (
    SELECT account_id, SUM(CASE WHEN amount > 0 THEN amount END) AS spend, COUNT(*) FILTER (WHERE fraud_flag) AS fraud
    FROM (SELECT DISTINCT * FROM card_transactions) GROUP BY account_id
), held AS (
    SELECT c.applicant_id, COUNT(*) AS n, SUM(c.current_balance) AS balance, SUM(c.credit_limit) AS credit, MAX(s.severity) AS severity,
           SUM(t.spend) AS spend, SUM(t.fraud) AS fraud
    FROM accounts c LEFT JOIN status s ON s.account_id = c.account_id LEFT JOIN activity t ON t.account_id = c.account_id
    WHERE c.applicant_id IS NOT NULL GROUP BY c.applicant_id
)
SELECT p.applicant_id, COALESCE(l.n, 0) AS applications, l.application_date AS latest_application_date, l.fico_score AS latest_fico_score,
       l.decision_status AS latest_decision,
       (SELECT ARG_MIN(b.risk_tier, b.fico_band_id) FROM fico_bands b WHERE l.fico_score BETWEEN b.min_score AND b.max_score) AS risk_tier,
       COALESCE(h.n, 0) AS accounts, CAST(h.balance AS DECIMAL(24, 2)) AS total_balance, CAST(h.credit AS DECIMAL(24, 2)) AS total_limit,
       CASE h.severity WHEN 0 THEN 'Current' WHEN 1 THEN '30' WHEN 2 THEN '60' WHEN 3 THEN '90+' END AS worst_status,
       CAST(COALESCE(h.spend, 0) AS DECIMAL(24, 2)) AS spend, CAST(COALESCE(h.fraud, 0) AS BIGINT) AS fraud_transactions
FROM applicants p LEFT JOIN latest l ON l.applicant_id = p.applicant_id LEFT JOIN held h ON h.applicant_id = p.applicant_id
