WITH raw AS (
  SELECT 'entry_type' AS column_name, entry_type AS raw_value FROM item_ledger_entries
  UNION ALL SELECT 'document_type', document_type FROM item_ledger_entries
  UNION ALL SELECT 'item_tracking', item_tracking FROM item_ledger_entries
)
SELECT column_name, raw_value,
       replace(replace(raw_value, '_x0020_', ' '), '_x002E_', '.') AS decoded_value, count(*) AS rows
FROM raw GROUP BY column_name, raw_value
