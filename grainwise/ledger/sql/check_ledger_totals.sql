WITH settled AS (SELECT DISTINCT * FROM ledger_transactions WHERE status = 'completed'),
measured (metric, actual, expected) AS (
    SELECT 'credits', sum(amount), 4600.00 FROM settled WHERE amount > 0
    UNION ALL SELECT 'debits', sum(amount), -948.90 FROM settled WHERE amount < 0
    UNION ALL SELECT 'net', sum(amount), 3651.10 FROM settled
)
SELECT metric, actual, expected::DECIMAL(38, 2) AS expected, coalesce(actual = expected, false) AS ok
FROM measured
