WITH legs AS (
    SELECT transaction_id, transaction_date, amount, abs(amount) AS magnitude,
           row_number() OVER (PARTITION BY transaction_date, amount ORDER BY transaction_id) AS k
    FROM (SELECT DISTINCT * FROM ledger_transactions)
    WHERE transaction_type = 'transfer' AND status = 'completed'
)
SELECT transaction_date, magnitude, outgoing.transaction_id AS out_id, incoming.transaction_id AS in_id
FROM (FROM legs WHERE amount < 0) outgoing
FULL JOIN (FROM legs WHERE amount > 0) incoming USING (transaction_date, magnitude, k)
