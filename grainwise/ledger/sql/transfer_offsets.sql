SELECT transaction_date, abs(amount) AS magnitude, count(*) FILTER (WHERE amount < 0) AS out_legs,
       count(*) FILTER (WHERE amount > 0) AS in_legs, sum(amount) AS net
FROM (SELECT DISTINCT * FROM ledger_transactions)
WHERE transaction_type = 'transfer' AND amount IS NOT NULL
GROUP BY transaction_date, magnitude
