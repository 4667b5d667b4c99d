WITH delivered AS (
    SELECT sum(amount) FILTER (WHERE amount > 0) AS credits, sum(amount) FILTER (WHERE amount < 0) AS debits,
           sum(amount) AS net, sum(abs(amount)) AS volume
    FROM ledger_transactions
    WHERE status = 'completed'
),
once AS (
    SELECT sum(amount) FILTER (WHERE amount > 0) AS credits, sum(amount) FILTER (WHERE amount < 0) AS debits,
           sum(amount) AS net, sum(abs(amount)) AS volume
    FROM (SELECT DISTINCT * FROM ledger_transactions)
    WHERE status = 'completed'
)
SELECT *, coalesce(actual = expected, false) AS ok
FROM (FROM delivered UNPIVOT INCLUDE NULLS (actual FOR metric IN (credits, debits, net, volume)))
JOIN (FROM once UNPIVOT INCLUDE NULLS (expected FOR metric IN (credits, debits, net, volume))) USING (metric)
