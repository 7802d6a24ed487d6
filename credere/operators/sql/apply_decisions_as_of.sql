-- Decision under the policy version in force on the application date; lowest matching rule id wins.
WITH starts AS (
    SELECT rule_version, MAX(effective_date) AS starts_on FROM decision_rules GROUP BY rule_version
), per_day AS (
    SELECT starts_on, MAX(rule_version) AS rule_version FROM starts GROUP BY starts_on
), versions AS (
    SELECT rule_version, starts_on, LEAD(starts_on) OVER (ORDER BY starts_on) AS ends_on FROM per_day
), governed AS (
    SELECT a.*, v.rule_version AS governing_version
    FROM applications a
    LEFT JOIN versions v
      ON a.application_date >= v.starts_on AND (v.ends_on IS NULL OR a.application_date < v.ends_on)
), m AS (
    SELECT g.application_id, r.decision_outcome, r.rule_version,
           ROW_NUMBER() OVER (PARTITION BY g.application_id ORDER BY r.rule_id) AS rn
    FROM governed g
    JOIN decision_rules r
      ON r.rule_version = g.governing_version
     AND g.fico_score BETWEEN r.min_fico AND r.max_fico
     AND g.dti_ratio <= r.max_dti
), w AS (SELECT * FROM m WHERE rn = 1)
SELECT a.application_id, a.applicant_id, a.application_date, a.requested_amount, a.fico_score, a.income,
       a.dti_ratio,
       CASE WHEN w.application_id IS NOT NULL THEN w.decision_outcome ELSE a.decision_status END AS decision_status,
       CASE WHEN w.application_id IS NOT NULL THEN 'RULE_V' || CAST(w.rule_version AS VARCHAR)
            ELSE a.decision_reason_code END AS decision_reason_code
FROM applications a
LEFT JOIN w ON a.application_id = w.application_id
