SELECT 'item_ledger_entries' AS table_name, 'posting_date' AS column_name,
  CASE WHEN "posting_date" IS NULL THEN 'null' WHEN trim("posting_date") = '' THEN 'blank'
       WHEN regexp_full_match("posting_date", '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime("posting_date", '%Y-%m-%d') IS NOT NULL THEN 'iso'
       WHEN regexp_full_match("posting_date", '[0-9]{2}/[0-9]{2}/[0-9]{4}') AND try_strptime("posting_date", '%d/%m/%Y') IS NOT NULL THEN 'dmy'
       ELSE 'invalid' END AS form, count(*) AS rows
FROM item_ledger_entries GROUP BY 3
UNION ALL
SELECT 'value_entries' AS table_name, 'posting_date' AS column_name,
  CASE WHEN "posting_date" IS NULL THEN 'null' WHEN trim("posting_date") = '' THEN 'blank'
       WHEN regexp_full_match("posting_date", '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime("posting_date", '%Y-%m-%d') IS NOT NULL THEN 'iso'
       WHEN regexp_full_match("posting_date", '[0-9]{2}/[0-9]{2}/[0-9]{4}') AND try_strptime("posting_date", '%d/%m/%Y') IS NOT NULL THEN 'dmy'
       ELSE 'invalid' END AS form, count(*) AS rows
FROM value_entries GROUP BY 3
UNION ALL
SELECT 'pos_sales_entries' AS table_name, 'date' AS column_name,
  CASE WHEN "date" IS NULL THEN 'null' WHEN trim("date") = '' THEN 'blank'
       WHEN regexp_full_match("date", '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime("date", '%Y-%m-%d') IS NOT NULL THEN 'iso'
       WHEN regexp_full_match("date", '[0-9]{2}/[0-9]{2}/[0-9]{4}') AND try_strptime("date", '%d/%m/%Y') IS NOT NULL THEN 'dmy'
       ELSE 'invalid' END AS form, count(*) AS rows
FROM pos_sales_entries GROUP BY 3
UNION ALL
SELECT 'transfer_headers' AS table_name, 'shipment_date' AS column_name,
  CASE WHEN "shipment_date" IS NULL THEN 'null' WHEN trim("shipment_date") = '' THEN 'blank'
       WHEN regexp_full_match("shipment_date", '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime("shipment_date", '%Y-%m-%d') IS NOT NULL THEN 'iso'
       WHEN regexp_full_match("shipment_date", '[0-9]{2}/[0-9]{2}/[0-9]{4}') AND try_strptime("shipment_date", '%d/%m/%Y') IS NOT NULL THEN 'dmy'
       ELSE 'invalid' END AS form, count(*) AS rows
FROM transfer_headers GROUP BY 3
UNION ALL
SELECT 'transfer_headers' AS table_name, 'receipt_date' AS column_name,
  CASE WHEN "receipt_date" IS NULL THEN 'null' WHEN trim("receipt_date") = '' THEN 'blank'
       WHEN regexp_full_match("receipt_date", '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime("receipt_date", '%Y-%m-%d') IS NOT NULL THEN 'iso'
       WHEN regexp_full_match("receipt_date", '[0-9]{2}/[0-9]{2}/[0-9]{4}') AND try_strptime("receipt_date", '%d/%m/%Y') IS NOT NULL THEN 'dmy'
       ELSE 'invalid' END AS form, count(*) AS rows
FROM transfer_headers GROUP BY 3
UNION ALL
SELECT 'transfer_headers' AS table_name, 'posting_date' AS column_name,
  CASE WHEN "posting_date" IS NULL THEN 'null' WHEN trim("posting_date") = '' THEN 'blank'
       WHEN regexp_full_match("posting_date", '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime("posting_date", '%Y-%m-%d') IS NOT NULL THEN 'iso'
       WHEN regexp_full_match("posting_date", '[0-9]{2}/[0-9]{2}/[0-9]{4}') AND try_strptime("posting_date", '%d/%m/%Y') IS NOT NULL THEN 'dmy'
       ELSE 'invalid' END AS form, count(*) AS rows
FROM transfer_headers GROUP BY 3
UNION ALL
SELECT 'transfer_lines' AS table_name, 'shipment_date' AS column_name,
  CASE WHEN "shipment_date" IS NULL THEN 'null' WHEN trim("shipment_date") = '' THEN 'blank'
       WHEN regexp_full_match("shipment_date", '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime("shipment_date", '%Y-%m-%d') IS NOT NULL THEN 'iso'
       WHEN regexp_full_match("shipment_date", '[0-9]{2}/[0-9]{2}/[0-9]{4}') AND try_strptime("shipment_date", '%d/%m/%Y') IS NOT NULL THEN 'dmy'
       ELSE 'invalid' END AS form, count(*) AS rows
FROM transfer_lines GROUP BY 3
UNION ALL
SELECT 'sales_prices' AS table_name, 'starting_date' AS column_name,
  CASE WHEN "starting_date" IS NULL THEN 'null' WHEN trim("starting_date") = '' THEN 'blank'
       WHEN regexp_full_match("starting_date", '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime("starting_date", '%Y-%m-%d') IS NOT NULL THEN 'iso'
       WHEN regexp_full_match("starting_date", '[0-9]{2}/[0-9]{2}/[0-9]{4}') AND try_strptime("starting_date", '%d/%m/%Y') IS NOT NULL THEN 'dmy'
       ELSE 'invalid' END AS form, count(*) AS rows
FROM sales_prices GROUP BY 3
UNION ALL
SELECT 'sales_prices' AS table_name, 'ending_date' AS column_name,
  CASE WHEN "ending_date" IS NULL THEN 'null' WHEN trim("ending_date") = '' THEN 'blank'
       WHEN regexp_full_match("ending_date", '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime("ending_date", '%Y-%m-%d') IS NOT NULL THEN 'iso'
       WHEN regexp_full_match("ending_date", '[0-9]{2}/[0-9]{2}/[0-9]{4}') AND try_strptime("ending_date", '%d/%m/%Y') IS NOT NULL THEN 'dmy'
       ELSE 'invalid' END AS form, count(*) AS rows
FROM sales_prices GROUP BY 3
