WITH coded (table_name, column_name, code, codes) AS (
    SELECT 'retail_products', 'is_active', is_active::VARCHAR, ['0', '1']
    FROM retail_products
    UNION ALL
    SELECT 'retail_orders', 'status', status, ['paid', 'shipped', 'cancelled', 'pending']
    FROM retail_orders
    UNION ALL
    SELECT 'retail_orders', 'channel', channel, ['web', 'mobile', 'store']
    FROM retail_orders
    UNION ALL
    SELECT 'ledger_transactions', 'transaction_type', transaction_type, ['debit', 'credit', 'transfer']
    FROM ledger_transactions
    UNION ALL
    SELECT 'ledger_transactions', 'status', status, ['completed', 'pending', 'failed']
    FROM ledger_transactions
)
SELECT table_name, column_name, code, count(*) AS row_count, coalesce(list_contains(codes, code), false) AS documented
FROM coded
GROUP BY ALL
