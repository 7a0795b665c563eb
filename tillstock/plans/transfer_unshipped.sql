WITH h AS (
  SELECT * FROM transfer_headers
  QUALIFY row_number() OVER (PARTITION BY company_name, no
                             ORDER BY system_row_version DESC NULLS LAST, extracted_at DESC NULLS LAST) = 1
), l AS (
  SELECT * FROM transfer_lines
  QUALIFY row_number() OVER (PARTITION BY company_name, document_no, line_no
                             ORDER BY system_row_version DESC NULLS LAST, extracted_at DESC NULLS LAST) = 1
)
SELECT h.company_name, l.document_no, l.line_no, l.transfer_to_code AS location_code, l.item_no, l.variant_code,
       CAST(round(l.quantity - l.quantity_shipped, 0) AS INTEGER) AS qty
FROM h JOIN l ON l.company_name = h.company_name AND l.document_no = h.no
WHERE h.status = 'Released' AND l.derived_from_line_no = 0 AND l.quantity - l.quantity_shipped <> 0
