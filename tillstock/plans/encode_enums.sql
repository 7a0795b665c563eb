WITH l AS (
  SELECT * FROM item_ledger_entries
  QUALIFY row_number() OVER (PARTITION BY company_name, entry_no
                             ORDER BY system_row_version DESC NULLS LAST, extracted_at DESC NULLS LAST) = 1
)
SELECT company_name, entry_no,
  CASE entry_type WHEN 'Purchase' THEN 0 WHEN 'Sale' THEN 1 WHEN 'Positive Adjustment' THEN 2
    WHEN 'Negative Adjustment' THEN 3 WHEN 'Transfer' THEN 4 WHEN 'Consumption' THEN 5 WHEN 'Output' THEN 6 END
    AS entry_type_code,
  CASE document_type WHEN '' THEN 0 WHEN 'Sales Shipment' THEN 1 WHEN 'Sales Invoice' THEN 2
    WHEN 'Sales Return Receipt' THEN 3 WHEN 'Sales Credit Memo' THEN 4 WHEN 'Purchase Receipt' THEN 5
    WHEN 'Purchase Invoice' THEN 6 WHEN 'Purchase Return Shipment' THEN 7 WHEN 'Purchase Credit Memo' THEN 8
    WHEN 'Transfer Shipment' THEN 9 WHEN 'Transfer Receipt' THEN 10 WHEN 'Service Shipment' THEN 11
    WHEN 'Service Invoice' THEN 12 WHEN 'Service Credit Memo' THEN 13 WHEN 'Posted Assembly' THEN 14
    WHEN 'Inventory Receipt' THEN 15 WHEN 'Inventory Shipment' THEN 16 WHEN 'Direct Transfer' THEN 17 END
    AS document_type_code
FROM l
