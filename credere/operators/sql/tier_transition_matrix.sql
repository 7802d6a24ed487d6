-- Every re-application paired with the accounts that its applicant opened before.
WITH banded AS (
    SELECT a.*, DENSE_RANK() OVER (PARTITION BY a.applicant_id ORDER BY a.application_date, a.application_id) AS nth, b.risk_tier
    FROM applications a JOIN fico_bands b ON a.fico_score BETWEEN b.min_score AND b.max_score
    WHERE a.applicant_id IS NOT NULL
), moves AS (
    SELECT p.risk_tier AS from_tier, n.risk_tier AS to_tier, COUNT(*) AS transitions
    FROM banded n JOIN banded p ON p.applicant_id = n.applicant_id AND p.nth = n.nth - 1
    JOIN accounts c ON c.applicant_id = n.applicant_id AND c.origination_date < n.application_date
    GROUP BY p.risk_tier, n.risk_tier
)
SELECT from_tier, to_tier, transitions,
       CAST(ROUND(CAST(100 * transitions AS DECIMAL(18, 6)) / SUM(transitions) OVER (PARTITION BY from_tier), 2) AS DECIMAL(5, 2)) AS transition_pct
FROM moves
