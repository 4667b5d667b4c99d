SELECT DISTINCT transaction_id, account_id, amount, CASE WHEN amount > 0 THEN 'credit' ELSE 'debit' END AS side
FROM ledger_transactions
WHERE amount <> 0
