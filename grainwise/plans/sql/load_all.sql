WITH RECURSIVE
-- include kept_retail, kept_ledger, kept_clinic
SELECT split_part(table_name, '_', 1) AS dataset, table_name, kept_rows AS row_count,
       distinct_rows - kept_rows AS rejected_rows, max_key
FROM (FROM retail_sizes UNION ALL FROM ledger_sizes UNION ALL FROM clinic_sizes)
