SELECT transaction_id, account_id, t.merchant_id, amount, status, merchant_name, category,
       CASE WHEN t.merchant_id IS NULL THEN 'none' WHEN m.merchant_id IS NULL THEN 'unknown' ELSE 'found' END AS link
FROM ledger_transactions t
LEFT JOIN ledger_merchants m ON m.merchant_id = t.merchant_id
