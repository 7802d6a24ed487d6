-- Probability of default of each banded application's tier.
SELECT a.application_id, a.applicant_id, b.risk_tier,
       CAST(CASE b.risk_tier WHEN 'High Risk' THEN 0.08 WHEN 'Near Prime' THEN 0.05
                             WHEN 'Prime' THEN 0.03 WHEN 'Super Prime' THEN 0.01 END AS DECIMAL(3, 2)) AS pd_rate
FROM applications a
JOIN fico_bands b ON a.fico_score BETWEEN b.min_score AND b.max_score
