SELECT sum(amount) FILTER (WHERE status = 'completed') AS settled_net, sum(amount) AS overall_net,
       overall_net - settled_net AS gap
FROM (SELECT DISTINCT * FROM ledger_transactions)
