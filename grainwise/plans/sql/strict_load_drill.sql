WITH
-- include kept_ledger
SELECT table_name, offered_rows, offered_rows - kept_rows AS bad_rows,
       bool_or(offered_rows > kept_rows) OVER () AS refused, kept_rows AS visible_rows
FROM ledger_sizes
