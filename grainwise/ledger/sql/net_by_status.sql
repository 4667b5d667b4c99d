SELECT status, count(*) AS transaction_count, sum(amount) AS net
FROM (SELECT DISTINCT * FROM ledger_transactions)
GROUP BY status
