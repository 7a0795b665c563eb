WITH h AS (
  SELECT * FROM transfer_headers
  QUALIFY row_number() OVER (PARTITION BY company_name, no
                             ORDER BY system_row_version DESC NULLS LAST, extracted_at DESC NULLS LAST) = 1
), l AS (
  SELECT * FROM transfer_lines
  QUALIFY row_number() OVER (PARTITION BY company_name, document_no, line_no
                             ORDER BY system_row_version DESC NULLS LAST, extracted_at DESC NULLS LAST) = 1
)
SELECT company_name, document_no, line_no, item_no FROM l
WHERE NOT EXISTS (SELECT 1 FROM h WHERE h.company_name = l.company_name AND h.no = l.document_no)
