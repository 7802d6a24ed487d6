-- Balance and 75 percent of the unused limit per tier of the applicant's applications.
WITH joined AS (
    SELECT b.risk_tier, c.current_balance AS balance,
           CASE WHEN c.current_balance IS NOT NULL THEN GREATEST(COALESCE(c.credit_limit - c.current_balance, 0), 0) END AS unused
    FROM accounts c
    JOIN applications a ON a.applicant_id = c.applicant_id
    JOIN fico_bands b ON a.fico_score BETWEEN b.min_score AND b.max_score
)
SELECT risk_tier, COUNT(*) AS account_count, CAST(SUM(balance) AS DECIMAL(24, 2)) AS drawn_balance,
       CAST(SUM(unused) AS DECIMAL(24, 2)) AS unused_limit,
       CAST(ROUND(SUM(balance) + CAST(SUM(unused) AS DECIMAL(24, 2)) * 0.75, 2) AS DECIMAL(24, 2)) AS projected_ead
FROM joined GROUP BY risk_tier
