WITH h AS (SELECT * FROM document_headers WHERE source = 'Sales'), broken AS (
  SELECT *, 'company_name' AS column_name, 'not_null' AS rule FROM h WHERE company_name IS NULL
  UNION ALL SELECT *, 'system_row_version' AS column_name, 'not_null' AS rule FROM h WHERE system_row_version IS NULL
  UNION ALL SELECT *, 'document_type' AS column_name, 'not_null' AS rule FROM h WHERE document_type IS NULL
  UNION ALL SELECT *, 'no' AS column_name, 'not_null' AS rule FROM h WHERE no IS NULL
  UNION ALL SELECT *, 'company_name', 'max_length' FROM h WHERE length(company_name) > 30
  UNION ALL SELECT *, 'document_type', 'max_length' FROM h WHERE length(document_type) > 40
  UNION ALL SELECT *, 'no', 'max_length' FROM h WHERE length(no) > 20
  UNION ALL SELECT *, 'sell_to_customer_no', 'max_length' FROM h WHERE length(sell_to_customer_no) > 20
  UNION ALL SELECT *, 'location_code', 'max_length' FROM h WHERE length(location_code) > 10
  UNION ALL SELECT *, 'external_document_no', 'max_length' FROM h WHERE length(external_document_no) > 35
  UNION ALL SELECT *, 'order_date', 'max_length' FROM h WHERE length(order_date) > 30
  UNION ALL SELECT *, 'shipment_date', 'max_length' FROM h WHERE length(shipment_date) > 30
  UNION ALL SELECT *, 'status', 'max_length' FROM h WHERE length(status) > 40
  UNION ALL SELECT *, 'quantity', 'precision' FROM h WHERE abs(quantity) >= 1000000000000000 OR trunc(quantity * 100000) <> quantity * 100000
  UNION ALL SELECT *, 'outstanding_quantity', 'precision' FROM h WHERE abs(outstanding_quantity) >= 1000000000000000 OR trunc(outstanding_quantity * 100000) <> outstanding_quantity * 100000
)
SELECT company_name, document_type, no, extracted_at, column_name, rule FROM broken
