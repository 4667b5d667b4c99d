SELECT DISTINCT *
FROM ledger_transactions
WHERE status = 'completed'
