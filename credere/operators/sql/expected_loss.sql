-- Balance x PD x LGD per account and banded application, rounded half up once to cents.
WITH pd AS (
    SELECT a.application_id, a.applicant_id,
           CAST(CASE b.risk_tier WHEN 'High Risk' THEN 0.08 WHEN 'Near Prime' THEN 0.05
                                 WHEN 'Prime' THEN 0.03 WHEN 'Super Prime' THEN 0.01 END AS DECIMAL(3, 2)) AS pd_rate
    FROM applications a
    JOIN fico_bands b ON a.fico_score BETWEEN b.min_score AND b.max_score
)
SELECT c.account_id, pd.application_id, c.current_balance AS ead, pd.pd_rate,
       CAST(0.45 AS DECIMAL(3, 2)) AS lgd_rate,
       CAST(ROUND(c.current_balance * pd.pd_rate * CAST(0.45 AS DECIMAL(3, 2)), 2) AS DECIMAL(22, 2)) AS expected_loss
FROM accounts c
JOIN pd ON c.applicant_id = pd.applicant_id
