-- Stability index of each month's tier mix after the first twelve months.
WITH banded AS (
    SELECT CAST(DATE_TRUNC('month', a.application_date) AS DATE) AS month, b.risk_tier
    FROM applications a JOIN fico_bands b ON a.fico_score BETWEEN b.min_score AND b.max_score
), marked AS (
    SELECT *, month < (SELECT MIN(month) FROM banded) + INTERVAL 12 MONTH AS is_base FROM banded
), tiers AS (SELECT DISTINCT risk_tier FROM marked),
base AS (
    SELECT t.risk_tier, COUNT(m.month) / (SELECT CAST(COUNT(*) AS DOUBLE) FROM marked WHERE is_base) AS b
    FROM tiers t LEFT JOIN marked m ON m.risk_tier = t.risk_tier AND m.is_base GROUP BY t.risk_tier
), months AS (SELECT month, COUNT(*) AS n FROM marked WHERE NOT is_base GROUP BY month),
shares AS (
    SELECT s.month, s.n, base.b, COUNT(m.month) / CAST(s.n AS DOUBLE) AS m
    FROM months s CROSS JOIN base LEFT JOIN marked m ON m.month = s.month AND m.risk_tier = base.risk_tier
    GROUP BY s.month, s.n, base.risk_tier, base.b
), filled AS (
    SELECT month, n, CASE WHEN b = 0 THEN 0.0001 ELSE b END AS b, CASE WHEN m = 0 THEN 0.0001 ELSE m END AS m FROM shares
)
SELECT month, n AS applications, SUM((m - b) * LN(m / b)) AS drift FROM filled GROUP BY month, n
