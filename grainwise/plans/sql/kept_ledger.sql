-- The ledger rows that a load keeps, as common table expressions for other statements to include.
kept_accounts AS (
    SELECT * FROM (FROM (SELECT DISTINCT * FROM ledger_accounts) QUALIFY count(*) OVER (PARTITION BY account_id) = 1)
    WHERE COLUMNS(*) IS NOT NULL
),
kept_merchants AS (
    SELECT * FROM ledger_merchants WHERE COLUMNS(*) IS NOT NULL
),
kept_transactions AS (
    SELECT * FROM (SELECT DISTINCT * FROM ledger_transactions WHERE COLUMNS(* EXCLUDE (merchant_id)) IS NOT NULL)
    SEMI JOIN kept_accounts USING (account_id)
    WHERE merchant_id IS NULL OR merchant_id IN (SELECT merchant_id FROM kept_merchants)
),
ledger_sizes (table_name, offered_rows, distinct_rows, kept_rows, max_key) AS (
    SELECT 'ledger_accounts', (SELECT count(*) FROM ledger_accounts),
           (SELECT count(DISTINCT t) FROM ledger_accounts t), count(*), max(account_id)
    FROM kept_accounts
    UNION ALL
    SELECT 'ledger_merchants', (SELECT count(*) FROM ledger_merchants),
           (SELECT count(DISTINCT t) FROM ledger_merchants t), count(*), max(merchant_id)
    FROM kept_merchants
    UNION ALL
    SELECT 'ledger_transactions', (SELECT count(*) FROM ledger_transactions),
           (SELECT count(DISTINCT t) FROM ledger_transactions t), count(*), max(transaction_id)
    FROM kept_transactions
)
