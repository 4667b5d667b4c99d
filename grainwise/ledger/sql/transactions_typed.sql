SELECT transaction_id, account_id, merchant_id, amount, transaction_type,
       CASE WHEN regexp_full_match(transaction_date, '\d{4}-\d\d-\d\d') AND transaction_date >= '0001'
            THEN try_cast(transaction_date AS DATE) END AS transaction_date,
       status
FROM ledger_transactions
