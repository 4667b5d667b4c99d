WITH RECURSIVE
-- include kept_retail
SELECT 'stopped' AS stage, table_name, 0::BIGINT AS visible_rows FROM retail_sizes
UNION ALL
SELECT 'restarted', table_name, kept_rows FROM retail_sizes
