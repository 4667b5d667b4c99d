SELECT merchant_id, sum(abs(amount)) AS volume, max(abs(amount)) AS largest_movement
FROM (SELECT DISTINCT * FROM ledger_transactions)
WHERE status = 'completed' AND merchant_id IS NOT NULL
GROUP BY merchant_id
