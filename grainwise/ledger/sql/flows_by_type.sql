SELECT transaction_type,
       sum(amount) FILTER (WHERE amount > 0) AS credits, sum(amount) FILTER (WHERE amount < 0) AS debits,
       sum(amount) AS net, sum(abs(amount)) AS volume
FROM (SELECT DISTINCT * FROM ledger_transactions)
WHERE status = 'completed'
GROUP BY transaction_type
