-- Per UTC arrival date: distinct rows and days between purchase and arrival.
WITH d AS (SELECT DISTINCT * FROM card_transactions),
l AS (
    SELECT CAST(timezone('UTC', ingested_at) AS DATE) AS arrival_date, transaction_date
    FROM d
), g AS (SELECT arrival_date, CAST(arrival_date - transaction_date AS INTEGER) AS lag_days FROM l)
SELECT arrival_date, COUNT(*) AS transactions,
       CAST(SUM(CASE WHEN lag_days <= 0 THEN 1 ELSE 0 END) AS BIGINT) AS same_day,
       CAST(SUM(CASE WHEN lag_days BETWEEN 1 AND 2 THEN 1 ELSE 0 END) AS BIGINT) AS within_2_days,
       CAST(SUM(CASE WHEN lag_days > 2 THEN 1 ELSE 0 END) AS BIGINT) AS late,
       MAX(lag_days) AS max_lag_days
FROM g GROUP BY arrival_date
