SELECT account_id, count(transaction_id) AS transaction_count,
       sum(amount) FILTER (WHERE amount > 0) AS credits, sum(amount) FILTER (WHERE amount < 0) AS debits,
       sum(amount) AS net, sum(abs(amount)) AS volume
FROM (SELECT DISTINCT account_id FROM ledger_accounts)
LEFT JOIN (SELECT DISTINCT * FROM ledger_transactions WHERE status = 'completed') USING (account_id)
GROUP BY account_id
