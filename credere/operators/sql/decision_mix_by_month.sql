-- Applications per month and stored decision, with the decision's half-up share of the month.
WITH g AS (
    SELECT CAST(date_trunc('month', application_date) AS DATE) AS month, decision_status,
           COUNT(*) AS applications, CAST(SUM(requested_amount) AS DECIMAL(24, 2)) AS requested_total
    FROM applications
    GROUP BY 1, 2
), t AS (SELECT *, SUM(applications) OVER (PARTITION BY month) AS total FROM g)
SELECT month, decision_status, applications, requested_total,
       CAST(CAST((20000 * applications + total) // (2 * total) AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(5, 2)) AS share_pct
FROM t
