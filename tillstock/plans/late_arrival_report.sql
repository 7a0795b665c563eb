SELECT 'item_cards' AS table_name, extracted_at::DATE AS extract_date, count(*) AS rows, count(*) FILTER (WHERE extracted_at > system_modified_at + INTERVAL 2 DAY) AS late_rows FROM item_cards GROUP BY 2
UNION ALL
SELECT 'item_variants' AS table_name, extracted_at::DATE AS extract_date, count(*) AS rows, count(*) FILTER (WHERE extracted_at > system_modified_at + INTERVAL 2 DAY) AS late_rows FROM item_variants GROUP BY 2
UNION ALL
SELECT 'sales_prices' AS table_name, extracted_at::DATE AS extract_date, count(*) AS rows, count(*) FILTER (WHERE extracted_at > system_modified_at + INTERVAL 2 DAY) AS late_rows FROM sales_prices GROUP BY 2
UNION ALL
SELECT 'item_ledger_entries' AS table_name, extracted_at::DATE AS extract_date, count(*) AS rows, count(*) FILTER (WHERE extracted_at > system_modified_at + INTERVAL 2 DAY) AS late_rows FROM item_ledger_entries GROUP BY 2
UNION ALL
SELECT 'value_entries' AS table_name, extracted_at::DATE AS extract_date, count(*) AS rows, count(*) FILTER (WHERE extracted_at > system_modified_at + INTERVAL 2 DAY) AS late_rows FROM value_entries GROUP BY 2
UNION ALL
SELECT 'pos_sales_entries' AS table_name, extracted_at::DATE AS extract_date, count(*) AS rows, count(*) FILTER (WHERE extracted_at > system_modified_at + INTERVAL 2 DAY) AS late_rows FROM pos_sales_entries GROUP BY 2
UNION ALL
SELECT 'pos_entry_status' AS table_name, extracted_at::DATE AS extract_date, count(*) AS rows, count(*) FILTER (WHERE extracted_at > system_modified_at + INTERVAL 2 DAY) AS late_rows FROM pos_entry_status GROUP BY 2
UNION ALL
SELECT 'transfer_headers' AS table_name, extracted_at::DATE AS extract_date, count(*) AS rows, count(*) FILTER (WHERE extracted_at > system_modified_at + INTERVAL 2 DAY) AS late_rows FROM transfer_headers GROUP BY 2
UNION ALL
SELECT 'transfer_lines' AS table_name, extracted_at::DATE AS extract_date, count(*) AS rows, count(*) FILTER (WHERE extracted_at > system_modified_at + INTERVAL 2 DAY) AS late_rows FROM transfer_lines GROUP BY 2
