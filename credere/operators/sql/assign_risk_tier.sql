-- Every application paired with each band containing its score.
SELECT a.*, b.risk_tier
FROM applications a
JOIN fico_bands b ON a.fico_score BETWEEN b.min_score AND b.max_score
