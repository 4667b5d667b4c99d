SELECT row_number() OVER (ORDER BY transaction_id) AS position, *
FROM ledger_transactions
