-- Stored decision against today's winning rule, with the number of matching rules.
WITH m AS (
    SELECT a.application_id, r.rule_id, r.rule_version, r.decision_outcome,
           ROW_NUMBER() OVER (PARTITION BY a.application_id ORDER BY r.rule_version DESC, r.rule_id) AS rn,
           COUNT(*) OVER (PARTITION BY a.application_id) AS n
    FROM applications a
    JOIN decision_rules r
      ON a.fico_score BETWEEN r.min_fico AND r.max_fico
     AND a.dti_ratio <= r.max_dti
), w AS (SELECT * FROM m WHERE rn = 1)
SELECT a.application_id, a.decision_status, a.decision_reason_code, w.rule_id, w.rule_version,
       CAST(COALESCE(w.n, 0) AS INTEGER) AS matching_rules,
       a.decision_status IS NOT DISTINCT FROM w.decision_outcome AS consistent
FROM applications a
LEFT JOIN w ON a.application_id = w.application_id
