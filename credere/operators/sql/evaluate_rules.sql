-- Every (application, rule) pair whose score range and DTI cap admit the application.
SELECT a.application_id, r.rule_id, r.decision_outcome
FROM applications a
JOIN decision_rules r
  ON a.fico_score BETWEEN r.min_fico AND r.max_fico
 AND a.dti_ratio <= r.max_dti
