WITH settled AS (
    SELECT DISTINCT *,
           CASE WHEN regexp_full_match(transaction_date, '\d{4}-\d\d-\d\d') AND transaction_date >= '0001'
                THEN try_cast(transaction_date AS DATE) END AS booked
    FROM ledger_transactions
    WHERE status = 'completed'
)
SELECT booked AS day, count(*) AS transaction_count,
       sum(amount) FILTER (WHERE amount > 0) AS credits, sum(amount) FILTER (WHERE amount < 0) AS debits,
       sum(amount) AS net, sum(abs(amount)) AS volume
FROM settled
WHERE booked IS NOT NULL
GROUP BY booked
