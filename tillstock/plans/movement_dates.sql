WITH l AS (
  SELECT *,
    CASE WHEN regexp_full_match(posting_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(posting_date, '%Y-%m-%d')::DATE
         WHEN regexp_full_match(posting_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(posting_date, '%d/%m/%Y')::DATE END AS d
  FROM item_ledger_entries
  QUALIFY row_number() OVER (PARTITION BY company_name, entry_no
                             ORDER BY system_row_version DESC NULLS LAST, extracted_at DESC NULLS LAST) = 1
)
SELECT company_name, location_code, item_no, variant_code,
  min(d) FILTER (WHERE quantity > 0) AS first_receipt,
  max(d) FILTER (WHERE (entry_type = 'Purchase' AND document_type = ' ')
                    OR (entry_type = 'Transfer' AND document_type = 'Transfer_x0020_Receipt')
                    OR entry_type = 'Positive_x0020_Adjmt_x002E_') AS last_receipt,
  max(d) FILTER (WHERE entry_type = 'Sale' AND document_type IN ('_x0020_', 'Sales_x0020_Shipment')) AS last_sale,
  max(d) FILTER (WHERE entry_type = 'Transfer' AND document_type = 'Transfer_x0020_Shipment') AS last_transfer_out
FROM l GROUP BY ALL
