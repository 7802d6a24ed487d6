-- The 100 largest balances, ties by account id, with their half-up share of total exposure.
WITH t AS (SELECT SUM(current_balance) AS total FROM accounts),
r AS (
    SELECT account_id, current_balance, credit_limit,
           ROW_NUMBER() OVER (ORDER BY current_balance DESC, account_id) AS rank
    FROM accounts WHERE current_balance IS NOT NULL
)
SELECT CAST(r.rank AS INTEGER) AS rank, r.account_id, r.current_balance, r.credit_limit,
       CASE WHEN t.total <> 0 THEN CAST(CAST(
           (2 * CAST(r.current_balance * 100 AS HUGEINT) * 1000000 + CAST(t.total * 100 AS HUGEINT))
           // (2 * CAST(t.total * 100 AS HUGEINT)) AS DECIMAL(30, 0)) * 0.0001 AS DECIMAL(9, 4)) END AS share_pct
FROM r CROSS JOIN t
WHERE r.rank <= 100
