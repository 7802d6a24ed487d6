-- Accounts whose stored utilization differs from balance / limit rounded half up to 4 places.
WITH c AS (
    SELECT account_id, utilization_ratio, current_balance, credit_limit,
           CAST(CAST(current_balance * 100 AS HUGEINT) AS HUGEINT) AS n,
           CAST(CAST(credit_limit * 100 AS HUGEINT) AS HUGEINT) AS d
    FROM accounts
    WHERE current_balance IS NOT NULL AND credit_limit > 0 AND utilization_ratio IS NOT NULL
), r AS (
    SELECT *, CAST(CAST(sign(n) * ((2 * abs(n) * 10000 + d) // (2 * d)) AS DECIMAL(18, 0)) * 0.0001
                   AS DECIMAL(10, 4)) AS computed_utilization
    FROM c
)
SELECT account_id, utilization_ratio, computed_utilization,
       CAST(utilization_ratio - computed_utilization AS DECIMAL(11, 4)) AS difference,
       current_balance > credit_limit AS over_limit
FROM r
WHERE utilization_ratio <> computed_utilization
