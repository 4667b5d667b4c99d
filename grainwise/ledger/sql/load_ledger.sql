WITH
-- include kept_ledger
SELECT metric, value::DECIMAL(38, 2) AS value
FROM (
    SELECT table_name AS metric, kept_rows AS value FROM ledger_sizes
    UNION ALL SELECT 'rejected_rows', sum(distinct_rows - kept_rows)::BIGINT FROM ledger_sizes
    UNION ALL SELECT 'credits', sum(amount) FROM kept_transactions WHERE status = 'completed' AND amount > 0
    UNION ALL SELECT 'debits', sum(amount) FROM kept_transactions WHERE status = 'completed' AND amount < 0
    UNION ALL SELECT 'net', sum(amount) FROM kept_transactions WHERE status = 'completed'
    UNION ALL SELECT 'without_merchant', count(*) FROM kept_transactions WHERE merchant_id IS NULL
)
