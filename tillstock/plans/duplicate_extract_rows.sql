SELECT * FROM (
  SELECT 'locations' AS table_name, (SELECT count(*) FROM locations) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM locations)) AS distinct_rows
  UNION ALL
  SELECT 'stores' AS table_name, (SELECT count(*) FROM stores) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM stores)) AS distinct_rows
  UNION ALL
  SELECT 'store_locations' AS table_name, (SELECT count(*) FROM store_locations) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM store_locations)) AS distinct_rows
  UNION ALL
  SELECT 'item_cards' AS table_name, (SELECT count(*) FROM item_cards) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM item_cards)) AS distinct_rows
  UNION ALL
  SELECT 'item_variants' AS table_name, (SELECT count(*) FROM item_variants) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM item_variants)) AS distinct_rows
  UNION ALL
  SELECT 'sales_prices' AS table_name, (SELECT count(*) FROM sales_prices) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM sales_prices)) AS distinct_rows
  UNION ALL
  SELECT 'item_ledger_entries' AS table_name, (SELECT count(*) FROM item_ledger_entries) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM item_ledger_entries)) AS distinct_rows
  UNION ALL
  SELECT 'value_entries' AS table_name, (SELECT count(*) FROM value_entries) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM value_entries)) AS distinct_rows
  UNION ALL
  SELECT 'pos_sales_entries' AS table_name, (SELECT count(*) FROM pos_sales_entries) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM pos_sales_entries)) AS distinct_rows
  UNION ALL
  SELECT 'pos_entry_status' AS table_name, (SELECT count(*) FROM pos_entry_status) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM pos_entry_status)) AS distinct_rows
  UNION ALL
  SELECT 'transfer_headers' AS table_name, (SELECT count(*) FROM transfer_headers) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM transfer_headers)) AS distinct_rows
  UNION ALL
  SELECT 'transfer_lines' AS table_name, (SELECT count(*) FROM transfer_lines) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM transfer_lines)) AS distinct_rows
)
