-- Accounts whose applicant has two or more applications.
WITH p AS (
    SELECT applicant_id, COUNT(*) AS application_count, MIN(fico_score) AS min_fico, MAX(fico_score) AS max_fico
    FROM applications WHERE applicant_id IS NOT NULL GROUP BY applicant_id
)
SELECT c.account_id, c.applicant_id, p.application_count, p.min_fico, p.max_fico
FROM accounts c JOIN p ON c.applicant_id = p.applicant_id
WHERE p.application_count >= 2
