-- Applications, approvals and the half-up approval percentage per risk tier.
WITH banded AS (
    SELECT a.decision_status, b.risk_tier
    FROM applications a
    JOIN fico_bands b ON a.fico_score BETWEEN b.min_score AND b.max_score
), g AS (
    SELECT risk_tier,
           COUNT(*) AS total_applications,
           CAST(SUM(CASE WHEN decision_status = 'Approved' THEN 1 ELSE 0 END) AS BIGINT) AS approvals
    FROM banded
    GROUP BY risk_tier
)
SELECT risk_tier, total_applications, approvals,
       CAST(CAST((20000 * approvals + total_applications) // (2 * total_applications) AS DECIMAL(18, 0)) * 0.01
            AS DECIMAL(5, 2)) AS approval_rate_pct
FROM g
