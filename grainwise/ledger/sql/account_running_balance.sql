WITH lines AS (
    SELECT DISTINCT transaction_id, account_id,
           CASE WHEN regexp_full_match(transaction_date, '\d{4}-\d\d-\d\d') AND transaction_date >= '0001'
                THEN try_cast(transaction_date AS DATE) END AS transaction_date,
           amount
    FROM ledger_transactions
    WHERE status = 'completed'
)
SELECT *, sum(amount) OVER (PARTITION BY account_id ORDER BY transaction_date, transaction_id) AS balance
FROM lines
WHERE COLUMNS(*) IS NOT NULL
