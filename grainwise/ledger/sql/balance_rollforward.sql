WITH
-- include kept_ledger, kept_later_ledger
, entries (account_id, old_net, removed, new_net, added) AS (
    SELECT account_id, amount, IF(transaction_id IN (SELECT transaction_id FROM later_transactions), 0, amount), 0, 0
    FROM kept_transactions WHERE status = 'completed'
    UNION ALL
    SELECT account_id, 0, 0, amount, IF(transaction_id IN (SELECT transaction_id FROM kept_transactions), 0, amount)
    FROM later_transactions WHERE status = 'completed'
)
SELECT account_id, sum(old_net) AS old_net, sum(added) AS added, sum(removed) AS removed,
       sum(new_net) - sum(old_net) - sum(added) + sum(removed) AS restated, sum(new_net) AS new_net
FROM entries GROUP BY account_id
