WITH l AS (
  SELECT * FROM item_ledger_entries
  QUALIFY row_number() OVER (PARTITION BY company_name, entry_no
                             ORDER BY system_row_version DESC NULLS LAST, extracted_at DESC NULLS LAST) = 1
), v AS (
  SELECT * FROM value_entries
  QUALIFY row_number() OVER (PARTITION BY company_name, entry_no
                             ORDER BY system_row_version DESC NULLS LAST, extracted_at DESC NULLS LAST) = 1
), s AS (
  SELECT company_name, item_ledger_entry_no AS entry_no, sum(item_ledger_entry_quantity) AS valued_qty
  FROM v GROUP BY ALL
)
SELECT l.company_name, l.entry_no, 'missing_value' AS issue, l.quantity AS ledger_qty, NULL::DECIMAL(38,20) AS valued_qty
FROM l WHERE NOT EXISTS (SELECT 1 FROM v WHERE v.company_name = l.company_name AND v.item_ledger_entry_no = l.entry_no)
UNION ALL
SELECT l.company_name, l.entry_no, 'quantity_mismatch', l.quantity, s.valued_qty
FROM l JOIN s ON s.company_name = l.company_name AND s.entry_no = l.entry_no
WHERE (s.valued_qty = l.quantity) IS NOT TRUE
UNION ALL
SELECT l.company_name, l.entry_no, 'location_mismatch', l.quantity, s.valued_qty
FROM l JOIN s ON s.company_name = l.company_name AND s.entry_no = l.entry_no
WHERE EXISTS (SELECT 1 FROM v WHERE v.company_name = l.company_name AND v.item_ledger_entry_no = l.entry_no
              AND v.location_code IS DISTINCT FROM l.location_code)
UNION ALL
SELECT s.company_name, s.entry_no, 'orphan_value', NULL, s.valued_qty
FROM s WHERE NOT EXISTS (SELECT 1 FROM l WHERE l.company_name = s.company_name AND l.entry_no = s.entry_no)
