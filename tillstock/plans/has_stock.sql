WITH l AS (
  SELECT * FROM item_ledger_entries
  QUALIFY row_number() OVER (PARTITION BY company_name, entry_no
                             ORDER BY system_row_version DESC NULLS LAST, extracted_at DESC NULLS LAST) = 1
), h AS (
  SELECT * FROM transfer_headers
  QUALIFY row_number() OVER (PARTITION BY company_name, no
                             ORDER BY system_row_version DESC NULLS LAST, extracted_at DESC NULLS LAST) = 1
), tl AS (
  SELECT * FROM transfer_lines
  QUALIFY row_number() OVER (PARTITION BY company_name, document_no, line_no
                             ORDER BY system_row_version DESC NULLS LAST, extracted_at DESC NULLS LAST) = 1
), soh AS (
  SELECT company_name, location_code, item_no, variant_code, sum(quantity) AS q FROM l GROUP BY ALL
), git AS (
  SELECT h.company_name, coalesce(h.transfer_to_code, tl.transfer_to_code) AS location_code, tl.item_no, tl.variant_code,
         sum(tl.quantity_shipped - tl.quantity_received) AS q
  FROM h LEFT JOIN tl ON tl.company_name = h.company_name AND tl.document_no = h.no GROUP BY ALL
), k AS (
  SELECT company_name, location_code, item_no, variant_code FROM soh
  UNION SELECT company_name, location_code, item_no, variant_code FROM git
)
SELECT k.*, CASE WHEN coalesce(soh.q, 0) + coalesce(git.q, 0) <> 0 THEN 'YES' ELSE 'NO' END AS has_stock
FROM k
LEFT JOIN soh ON soh.company_name IS NOT DISTINCT FROM k.company_name AND soh.location_code IS NOT DISTINCT FROM k.location_code
  AND soh.item_no IS NOT DISTINCT FROM k.item_no AND soh.variant_code IS NOT DISTINCT FROM k.variant_code
LEFT JOIN git ON git.company_name IS NOT DISTINCT FROM k.company_name AND git.location_code IS NOT DISTINCT FROM k.location_code
  AND git.item_no IS NOT DISTINCT FROM k.item_no AND git.variant_code IS NOT DISTINCT FROM k.variant_code
