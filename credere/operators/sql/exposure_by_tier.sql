-- Accounts, balance and half-up mean stored utilization per tier of the applicant's applications.
WITH j AS (
    SELECT c.account_id, c.current_balance, c.utilization_ratio, b.risk_tier
    FROM accounts c
    JOIN applications a ON c.applicant_id = a.applicant_id
    JOIN fico_bands b ON a.fico_score BETWEEN b.min_score AND b.max_score
), g AS (
    SELECT risk_tier, COUNT(account_id) AS account_count,
           CAST(SUM(current_balance) AS DECIMAL(24, 2)) AS total_exposure,
           CAST(SUM(CAST(utilization_ratio * 10000 AS HUGEINT)) AS HUGEINT) AS n,
           COUNT(utilization_ratio) AS d
    FROM j GROUP BY risk_tier
)
SELECT risk_tier, account_count, total_exposure,
       CASE WHEN d > 0 THEN CAST(CAST(sign(n) * ((2 * abs(n) + d) // (2 * d)) AS DECIMAL(18, 0)) * 0.0001
                                 AS DECIMAL(6, 4)) END AS avg_utilization
FROM g
