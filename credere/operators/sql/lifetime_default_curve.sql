-- Share of each tier's accounts that default by each month on book, from the accounts observed so far.
WITH tiered AS (
    SELECT c.account_id, c.origination_date, b.risk_tier FROM accounts c
    JOIN applications p ON p.applicant_id = c.applicant_id AND p.application_date <= c.origination_date
    JOIN fico_bands b ON p.fico_score BETWEEN b.min_score AND b.max_score
    QUALIFY ROW_NUMBER() OVER (PARTITION BY c.account_id ORDER BY p.application_date DESC, p.application_id DESC, b.fico_band_id) = 1
), resolved AS (
    SELECT * FROM account_snapshots
    QUALIFY ROW_NUMBER() OVER (PARTITION BY account_id, snapshot_date ORDER BY snapshot_id DESC) = 1
), seen AS (
    SELECT account_id, MIN(snapshot_date) AS first_date, MAX(snapshot_date) AS latest_date,
           MIN(snapshot_date) FILTER (WHERE delinquency_status = '90+') AS default_date
    FROM resolved GROUP BY account_id
), lives AS (
    SELECT t.account_id, t.risk_tier, DATE_DIFF('month', t.origination_date, s.first_date) AS first_month,
           DATE_DIFF('month', t.origination_date, COALESCE(s.default_date, s.latest_date)) AS last_month,
           s.default_date IS NOT NULL AS defaulted
    FROM tiered t JOIN seen s ON s.account_id = t.account_id
    WHERE s.default_date IS NULL OR s.default_date > s.first_date
), months AS (
    SELECT risk_tier, defaulted AND m = last_month AS defaults_now, m
    FROM lives, UNNEST(GENERATE_SERIES(first_month + 1, last_month)) AS g(m)
), counted AS (
    SELECT risk_tier, CAST(m AS INT) AS months_on_book, COUNT(*) AS at_risk, COUNT(*) FILTER (WHERE defaults_now) AS defaults
    FROM months GROUP BY risk_tier, m
)
SELECT risk_tier, months_on_book, at_risk, defaults,
       1 - PRODUCT(1 - defaults / at_risk) OVER (PARTITION BY risk_tier ORDER BY months_on_book) AS cumulative_default
FROM counted
