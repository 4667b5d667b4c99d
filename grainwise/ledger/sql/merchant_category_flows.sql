WITH settled AS (
    SELECT DISTINCT *,
           CASE WHEN regexp_full_match(transaction_date, '\d{4}-\d\d-\d\d') AND transaction_date >= '0001'
                THEN try_cast(transaction_date AS DATE) END AS booked
    FROM ledger_transactions
    WHERE status = 'completed'
)
SELECT date_trunc('month', booked)::DATE AS month,
       CASE WHEN t.merchant_id IS NULL THEN 'none' WHEN m.merchant_id IS NULL THEN 'unknown' ELSE 'found' END AS link,
       category, count(*) AS transaction_count,
       sum(amount) FILTER (WHERE amount > 0) AS credits, sum(amount) FILTER (WHERE amount < 0) AS debits,
       sum(amount) AS net, sum(abs(amount)) AS volume
FROM settled t
LEFT JOIN ledger_merchants m ON m.merchant_id = t.merchant_id
GROUP BY ALL
