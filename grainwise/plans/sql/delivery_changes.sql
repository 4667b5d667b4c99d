WITH
-- include kept_ledger, kept_later_ledger
, compared (table_name, row_key, is_added, is_removed, differing, is_offered) AS (
    SELECT 'ledger_accounts', account_id, o.account_id IS NULL, n.account_id IS NULL,
           concat_ws(',',
                     IF(o.customer_name IS DISTINCT FROM n.customer_name, 'customer_name', NULL),
                     IF(o.account_type IS DISTINCT FROM n.account_type, 'account_type', NULL),
                     IF(o.opened_at IS DISTINCT FROM n.opened_at, 'opened_at', NULL)),
           account_id IN (SELECT account_id FROM later_ledger_accounts)
    FROM kept_accounts o FULL JOIN later_accounts n USING (account_id)
    UNION ALL
    SELECT 'ledger_merchants', merchant_id, o.merchant_id IS NULL, n.merchant_id IS NULL,
           concat_ws(',',
                     IF(o.merchant_name IS DISTINCT FROM n.merchant_name, 'merchant_name', NULL),
                     IF(o.category IS DISTINCT FROM n.category, 'category', NULL)),
           merchant_id IN (SELECT merchant_id FROM later_ledger_merchants)
    FROM kept_merchants o FULL JOIN later_merchants n USING (merchant_id)
    UNION ALL
    SELECT 'ledger_transactions', transaction_id, o.transaction_id IS NULL, n.transaction_id IS NULL,
           concat_ws(',',
                     IF(o.account_id IS DISTINCT FROM n.account_id, 'account_id', NULL),
                     IF(o.merchant_id IS DISTINCT FROM n.merchant_id, 'merchant_id', NULL),
                     IF(o.amount IS DISTINCT FROM n.amount, 'amount', NULL),
                     IF(o.transaction_type IS DISTINCT FROM n.transaction_type, 'transaction_type', NULL),
                     IF(o.transaction_date IS DISTINCT FROM n.transaction_date, 'transaction_date', NULL),
                     IF(o.status IS DISTINCT FROM n.status, 'status', NULL)),
           transaction_id IN (SELECT transaction_id FROM later_ledger_transactions)
    FROM kept_transactions o FULL JOIN later_transactions n USING (transaction_id)
)
SELECT table_name, row_key, IF(is_added, 'added', IF(is_removed, 'removed', 'changed')) AS change,
       IF(is_added OR is_removed, NULL, differing) AS changed_columns, is_removed AND is_offered AS rejected
FROM compared WHERE differing != ''
