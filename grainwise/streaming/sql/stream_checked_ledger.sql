SELECT * FROM (SELECT DISTINCT * FROM ledger_transactions WHERE COLUMNS(* EXCLUDE (merchant_id)) IS NOT NULL)
WHERE account_id IN (SELECT account_id FROM ledger_accounts)
  AND (merchant_id IS NULL OR merchant_id IN (SELECT merchant_id FROM ledger_merchants))
