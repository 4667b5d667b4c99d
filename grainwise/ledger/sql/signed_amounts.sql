WITH readings AS (
    SELECT sum(amount) FILTER (WHERE amount > 0) AS credits, sum(amount) FILTER (WHERE amount < 0) AS debits,
           sum(amount) AS net, sum(abs(amount)) AS volume
    FROM (SELECT DISTINCT * FROM ledger_transactions)
    WHERE status = 'completed'
)
SELECT unnest(['net', 'credits', 'debits', 'volume']) AS measure, unnest([net, credits, debits, volume]) AS value,
       unnest(['Change in balance: debits cancel credits.', 'Money in.', 'Money out, as a negative number.',
               'Money moved in either direction.']) AS reading
FROM readings
