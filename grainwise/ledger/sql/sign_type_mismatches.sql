SELECT DISTINCT transaction_id, account_id, amount, transaction_type, status,
       CASE sign(amount) WHEN 1 THEN 'credit' WHEN -1 THEN 'debit' WHEN 0 THEN 'neither' END AS side
FROM ledger_transactions
WHERE transaction_type IN ('debit', 'credit') AND side <> transaction_type
