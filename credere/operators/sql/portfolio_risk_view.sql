-- One risk row per account and banded application of its applicant.
WITH pd AS (
    SELECT a.application_id, a.applicant_id, b.risk_tier,
           CAST(CASE b.risk_tier WHEN 'High Risk' THEN 0.08 WHEN 'Near Prime' THEN 0.05
                                 WHEN 'Prime' THEN 0.03 WHEN 'Super Prime' THEN 0.01 END AS DECIMAL(3, 2)) AS pd_rate
    FROM applications a
    JOIN fico_bands b ON a.fico_score BETWEEN b.min_score AND b.max_score
)
SELECT c.account_id, pd.application_id, pd.applicant_id, pd.risk_tier, c.current_balance, pd.pd_rate,
       CAST(0.45 AS DECIMAL(3, 2)) AS lgd_rate
FROM accounts c
JOIN pd ON c.applicant_id = pd.applicant_id
