WITH l AS (
  SELECT *,
    CASE WHEN regexp_full_match(posting_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(posting_date, '%Y-%m-%d')::DATE
         WHEN regexp_full_match(posting_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(posting_date, '%d/%m/%Y')::DATE END AS d,
    replace(replace(entry_type, '_x0020_', ' '), '_x002E_', '.') AS et,
    replace(replace(document_type, '_x0020_', ' '), '_x002E_', '.') AS dt
  FROM item_ledger_entries
  QUALIFY row_number() OVER (PARTITION BY company_name, entry_no
                             ORDER BY system_row_version DESC NULLS LAST, extracted_at DESC NULLS LAST) = 1
), v AS (
  SELECT * FROM value_entries
  QUALIFY row_number() OVER (PARTITION BY company_name, entry_no
                             ORDER BY system_row_version DESC NULLS LAST, extracted_at DESC NULLS LAST) = 1
), x AS (
  SELECT * FROM item_ledger_details
  QUALIFY row_number() OVER (PARTITION BY company_name, entry_no
                             ORDER BY system_row_version DESC NULLS LAST, extracted_at DESC NULLS LAST) = 1
), r AS (
  SELECT company_name, item_no, variant_code, item_ledger_entry_no,
         sum(cost_amount_actual) AS a, sum(cost_amount_expected) AS e
  FROM v GROUP BY ALL
)
SELECT l.company_name, l.entry_no, strftime(l.d, '%Y%m%d') AS posting_date_id, l.quantity, l.item_tracking,
  x.global_dimension_1_code, x.document_line_no, x.shipped_qty_not_returned,
  CASE l.et WHEN 'Purchase' THEN 0 WHEN 'Sale' THEN 1 WHEN 'Positive Adjustment' THEN 2
    WHEN 'Negative Adjustment' THEN 3 WHEN 'Transfer' THEN 4 WHEN 'Consumption' THEN 5 WHEN 'Output' THEN 6 END
    AS entry_type_code,
  CASE l.dt WHEN '' THEN 0 WHEN 'Sales Shipment' THEN 1 WHEN 'Sales Invoice' THEN 2
    WHEN 'Sales Return Receipt' THEN 3 WHEN 'Sales Credit Memo' THEN 4 WHEN 'Purchase Receipt' THEN 5
    WHEN 'Purchase Invoice' THEN 6 WHEN 'Purchase Return Shipment' THEN 7 WHEN 'Purchase Credit Memo' THEN 8
    WHEN 'Transfer Shipment' THEN 9 WHEN 'Transfer Receipt' THEN 10 WHEN 'Service Shipment' THEN 11
    WHEN 'Service Invoice' THEN 12 WHEN 'Service Credit Memo' THEN 13 WHEN 'Posted Assembly' THEN 14
    WHEN 'Inventory Receipt' THEN 15 WHEN 'Inventory Shipment' THEN 16 WHEN 'Direct Transfer' THEN 17 END
    AS document_type_code,
  r.a AS cost_amount_actual, r.e AS cost_amount_expected, r.a + r.e AS net_cost
FROM l LEFT JOIN x ON x.company_name = l.company_name AND x.entry_no = l.entry_no
LEFT JOIN r
  ON r.company_name = l.company_name AND r.item_no = l.item_no
 AND r.variant_code = l.variant_code AND r.item_ledger_entry_no = l.entry_no
