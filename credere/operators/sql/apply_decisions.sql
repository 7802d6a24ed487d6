-- Decision of the winning rule (highest version, then lowest id); unmatched rows keep stored values.
WITH m AS (
    SELECT a.application_id, r.decision_outcome, r.rule_version,
           ROW_NUMBER() OVER (PARTITION BY a.application_id ORDER BY r.rule_version DESC, r.rule_id) AS rn
    FROM applications a
    JOIN decision_rules r
      ON a.fico_score BETWEEN r.min_fico AND r.max_fico
     AND a.dti_ratio <= r.max_dti
), w AS (SELECT * FROM m WHERE rn = 1)
SELECT a.application_id, a.applicant_id, a.application_date, a.requested_amount, a.fico_score, a.income,
       a.dti_ratio,
       CASE WHEN w.application_id IS NOT NULL THEN w.decision_outcome ELSE a.decision_status END AS decision_status,
       CASE WHEN w.application_id IS NOT NULL THEN 'RULE_V' || CAST(w.rule_version AS VARCHAR)
            ELSE a.decision_reason_code END AS decision_reason_code
FROM applications a
LEFT JOIN w ON a.application_id = w.application_id
