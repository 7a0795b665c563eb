WITH l AS (
  SELECT * FROM item_ledger_entries
  QUALIFY row_number() OVER (PARTITION BY company_name, entry_no
                             ORDER BY system_row_version DESC NULLS LAST, extracted_at DESC NULLS LAST) = 1
)
SELECT company_name, location_code, item_no, variant_code,
  sum(quantity) FILTER (WHERE entry_type = 'Purchase'
                           OR (entry_type = 'Transfer' AND document_type = 'Transfer_x0020_Receipt')
                           OR (entry_type = 'Positive_x0020_Adjmt_x002E_' AND document_type = ' ')) AS qty_received,
  -sum(quantity) FILTER (WHERE entry_type = 'Sale') AS qty_sold
FROM l GROUP BY ALL
