-- The rows that a load keeps of the ledger's later delivery, as common table expressions.
later_accounts AS (
    FROM (FROM (SELECT DISTINCT * FROM later_ledger_accounts) QUALIFY count(*) OVER (PARTITION BY account_id) = 1)
    WHERE COLUMNS(*) IS NOT NULL
),
later_merchants AS (
    FROM later_ledger_merchants WHERE COLUMNS(*) IS NOT NULL
),
later_transactions AS (
    FROM (
        FROM (SELECT DISTINCT * FROM later_ledger_transactions) QUALIFY count(*) OVER (PARTITION BY transaction_id) = 1
    )
    WHERE COLUMNS(* EXCLUDE (merchant_id)) IS NOT NULL
      AND account_id IN (SELECT account_id FROM later_accounts)
      AND (merchant_id IS NULL OR merchant_id IN (SELECT merchant_id FROM later_merchants))
)
