-- Rolling mean and sample deviation over each account's last 31 distinct rows; strict upper-tail flag.
WITH d AS (SELECT DISTINCT * FROM card_transactions),
w AS (
    SELECT transaction_id, account_id, transaction_date, amount,
           CAST(amount * 100 AS HUGEINT) AS x,
           COUNT(amount) OVER f AS n,
           SUM(CAST(amount * 100 AS HUGEINT)) OVER f AS s,
           SUM(CAST(amount * 100 AS HUGEINT) * CAST(amount * 100 AS HUGEINT)) OVER f AS q
    FROM d
    WINDOW f AS (PARTITION BY account_id
                 ORDER BY transaction_date, transaction_id, ingested_at NULLS FIRST, amount NULLS FIRST,
                          merchant_category NULLS FIRST, fraud_flag NULLS FIRST
                 ROWS BETWEEN 30 PRECEDING AND CURRENT ROW)
)
SELECT transaction_id, account_id, transaction_date, amount,
       CASE WHEN n > 0 THEN CAST(CAST(sign(s) * ((2 * abs(s) * 10000 + n) // (2 * n)) AS DECIMAL(30, 0)) * 0.000001
                                 AS DECIMAL(18, 6)) END AS rolling_avg,
       CASE WHEN n >= 2 THEN sqrt(CAST(n * q - s * s AS DOUBLE) / (n * (n - 1))) / 100 END AS rolling_stddev,
       CASE WHEN n >= 2 AND n * x - s > 0 AND (n * x - s) * (n * x - s) * (n - 1) > 9 * n * (n * q - s * s)
            THEN 1 ELSE 0 END AS anomaly_flag
FROM w
