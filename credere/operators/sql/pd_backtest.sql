-- Assigned default rate against observed defaults within twelve months of the first snapshot.
WITH banded AS (
    SELECT a.*, b.fico_band_id, b.risk_tier FROM applications a JOIN fico_bands b ON a.fico_score BETWEEN b.min_score AND b.max_score
), tiered AS (
    SELECT c.account_id, p.risk_tier FROM accounts c
    JOIN banded p ON p.applicant_id = c.applicant_id AND p.application_date <= c.origination_date
    QUALIFY ROW_NUMBER() OVER (PARTITION BY c.account_id ORDER BY p.application_date DESC, p.application_id DESC, p.fico_band_id) = 1
), resolved AS (
    SELECT * FROM account_snapshots
    QUALIFY ROW_NUMBER() OVER (PARTITION BY account_id, snapshot_date ORDER BY snapshot_id DESC) = 1
), numbered AS (
    SELECT account_id, snapshot_date, delinquency_status, MIN(snapshot_date) OVER (PARTITION BY account_id) AS first_date FROM resolved
), outcome AS (
    SELECT account_id,
           COALESCE(BOOL_OR(delinquency_status = '90+' AND snapshot_date = first_date), FALSE) AS starts_late,
           COALESCE(BOOL_OR(delinquency_status = '90+' AND snapshot_date > first_date
                            AND snapshot_date <= first_date + INTERVAL 12 MONTH), FALSE) AS defaulted
    FROM numbered GROUP BY account_id
), counted AS (
    SELECT t.risk_tier, COUNT(*) AS accounts, CAST(SUM(CAST(o.defaulted AS INT)) AS BIGINT) AS observed_defaults,
           CASE t.risk_tier WHEN 'High Risk' THEN 0.08 WHEN 'Near Prime' THEN 0.05 WHEN 'Prime' THEN 0.03 WHEN 'Super Prime' THEN 0.01 END AS pd_rate
    FROM tiered t JOIN outcome o ON o.account_id = t.account_id WHERE NOT o.starts_late GROUP BY t.risk_tier
)
SELECT risk_tier, CAST(pd_rate AS DECIMAL(3, 2)) AS pd_rate, accounts, CAST(accounts * pd_rate AS DECIMAL(24, 2)) AS expected_defaults,
       observed_defaults, CAST(ROUND(CAST(100 * observed_defaults AS DECIMAL(18, 6)) / accounts, 2) AS DECIMAL(5, 2)) AS observed_rate_pct
FROM counted
