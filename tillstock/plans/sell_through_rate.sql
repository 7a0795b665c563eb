WITH p AS (
  SELECT *,
    CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date, '%Y-%m-%d')::DATE
         WHEN regexp_full_match(date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(date, '%d/%m/%Y')::DATE END AS d
  FROM pos_sales_entries
  QUALIFY row_number() OVER (PARTITION BY company_name, store_no, pos_terminal_no, transaction_no, line_no
                             ORDER BY system_row_version DESC NULLS LAST, extracted_at DESC NULLS LAST) = 1
), b AS (
  SELECT * FROM store_locations
  QUALIFY row_number() OVER (PARTITION BY company_name, store_no, location_code
                             ORDER BY system_row_version DESC NULLS LAST, extracted_at DESC NULLS LAST) = 1
), sold AS (
  SELECT p.company_name, b.location_code, p.item_no, p.variant_code, -sum(p.quantity) AS units_sold
  FROM p LEFT JOIN b ON b.company_name = p.company_name AND b.store_no = p.store_no
  WHERE p.d BETWEEN DATE '2024-05-06' AND DATE '2024-06-30'
  GROUP BY ALL
), l AS (
  SELECT * FROM item_ledger_entries
  QUALIFY row_number() OVER (PARTITION BY company_name, entry_no
                             ORDER BY system_row_version DESC NULLS LAST, extracted_at DESC NULLS LAST) = 1
), soh AS (
  SELECT company_name, location_code, item_no, variant_code, sum(quantity) AS qty_on_hand FROM l GROUP BY ALL
), k AS (
  SELECT company_name, location_code, item_no, variant_code FROM sold
  UNION SELECT company_name, location_code, item_no, variant_code FROM soh
)
SELECT k.*, sold.units_sold, soh.qty_on_hand,
  CASE WHEN coalesce(sold.units_sold, 0) + coalesce(soh.qty_on_hand, 0) > 0
       THEN coalesce(sold.units_sold, 0)::DOUBLE / (coalesce(sold.units_sold, 0) + coalesce(soh.qty_on_hand, 0))::DOUBLE
  END AS sell_through
FROM k
LEFT JOIN sold ON sold.company_name IS NOT DISTINCT FROM k.company_name AND sold.location_code IS NOT DISTINCT FROM k.location_code
  AND sold.item_no IS NOT DISTINCT FROM k.item_no AND sold.variant_code IS NOT DISTINCT FROM k.variant_code
LEFT JOIN soh ON soh.company_name IS NOT DISTINCT FROM k.company_name AND soh.location_code IS NOT DISTINCT FROM k.location_code
  AND soh.item_no IS NOT DISTINCT FROM k.item_no AND soh.variant_code IS NOT DISTINCT FROM k.variant_code
