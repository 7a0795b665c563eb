WITH p AS (
  SELECT *,
    CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date, '%Y-%m-%d')::DATE
         WHEN regexp_full_match(date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(date, '%d/%m/%Y')::DATE END AS d
  FROM pos_sales_entries
  QUALIFY row_number() OVER (PARTITION BY company_name, store_no, pos_terminal_no, transaction_no, line_no
                             ORDER BY system_row_version DESC NULLS LAST, extracted_at DESC NULLS LAST) = 1
), st AS (
  SELECT * FROM pos_entry_status
  QUALIFY row_number() OVER (PARTITION BY company_name, store_no, pos_terminal_no, transaction_no, line_no
                             ORDER BY system_row_version DESC NULLS LAST, extracted_at DESC NULLS LAST) = 1
), b AS (
  SELECT * FROM store_locations
  QUALIFY row_number() OVER (PARTITION BY company_name, store_no, location_code
                             ORDER BY system_row_version DESC NULLS LAST, extracted_at DESC NULLS LAST) = 1
), loc AS (
  SELECT * FROM locations
  QUALIFY row_number() OVER (PARTITION BY company_name, code
                             ORDER BY system_row_version DESC NULLS LAST, extracted_at DESC NULLS LAST) = 1
), dl AS (
  SELECT b.company_name, b.location_code FROM b JOIN loc ON loc.company_name = b.company_name AND loc.code = b.location_code
), counted AS (
  SELECT p.company_name, p.store_no, p.item_no, p.variant_code, p.quantity
  FROM p LEFT JOIN st ON st.company_name = p.company_name AND st.store_no = p.store_no
    AND st.transaction_no = p.transaction_no AND st.line_no = p.line_no AND st.item_no = p.item_no
    AND st.variant_code = p.variant_code
  WHERE st.company_name IS NULL OR (st.status IS NOT NULL AND st.status <> 'Posted')
)
SELECT c.company_name, dl.location_code, c.item_no, c.variant_code, sum(c.quantity) AS quantity
FROM counted c LEFT JOIN dl ON dl.company_name = c.company_name AND dl.location_code = c.store_no
GROUP BY ALL
