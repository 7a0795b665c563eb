WITH p AS (
  SELECT *,
    CASE WHEN regexp_full_match(starting_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(starting_date, '%Y-%m-%d')::DATE
         WHEN regexp_full_match(starting_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(starting_date, '%d/%m/%Y')::DATE END AS s,
    CASE WHEN regexp_full_match(ending_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(ending_date, '%Y-%m-%d')::DATE
         WHEN regexp_full_match(ending_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(ending_date, '%d/%m/%Y')::DATE END AS e
  FROM (SELECT DISTINCT * FROM sales_prices)
  QUALIFY row_number() OVER (PARTITION BY company_name, item_no, sales_type, sales_code, starting_date, currency_code,
                                          variant_code, unit_of_measure_code, minimum_quantity
                             ORDER BY system_row_version DESC NULLS LAST, extracted_at DESC NULLS LAST) = 1
), vp AS (
  SELECT * FROM p WHERE sales_code = 'ALL' AND variant_code IS NOT NULL AND variant_code <> ''
    AND s <= DATE '2024-06-28' AND (e IS NULL OR e > DATE '2024-06-28')
  QUALIFY row_number() OVER (PARTITION BY company_name, item_no, variant_code
                             ORDER BY s DESC NULLS LAST, system_row_version DESC NULLS LAST, unit_price DESC NULLS LAST) = 1
), ip AS (
  SELECT * FROM p WHERE sales_code = 'ALL' AND variant_code IS NULL
    AND s <= DATE '2024-06-28' AND (e IS NULL OR e > DATE '2024-06-28')
  QUALIFY row_number() OVER (PARTITION BY company_name, item_no
                             ORDER BY s DESC NULLS LAST, system_row_version DESC NULLS LAST, unit_price DESC NULLS LAST) = 1
), h AS (
  SELECT * FROM transfer_headers
  QUALIFY row_number() OVER (PARTITION BY company_name, no
                             ORDER BY system_row_version DESC NULLS LAST, extracted_at DESC NULLS LAST) = 1
), l AS (
  SELECT * FROM transfer_lines
  QUALIFY row_number() OVER (PARTITION BY company_name, document_no, line_no
                             ORDER BY system_row_version DESC NULLS LAST, extracted_at DESC NULLS LAST) = 1
), c AS (
  SELECT * FROM item_cards
  QUALIFY row_number() OVER (PARTITION BY company_name, no
                             ORDER BY system_row_version DESC NULLS LAST, extracted_at DESC NULLS LAST) = 1
), git AS (
  SELECT h.company_name, coalesce(h.transfer_to_code, l.transfer_to_code) AS location_code, l.item_no, l.variant_code,
         sum(l.quantity_shipped - l.quantity_received) AS q
  FROM h LEFT JOIN l ON l.company_name = h.company_name AND l.document_no = h.no GROUP BY ALL
), sor AS (
  SELECT h.company_name, l.transfer_to_code AS location_code, l.item_no, l.variant_code,
         sum(CAST(round(l.quantity - l.quantity_shipped, 0) AS INTEGER)) AS q
  FROM h JOIN l ON l.company_name = h.company_name AND l.document_no = h.no
  WHERE h.status = 'Released' AND l.derived_from_line_no = 0 AND l.quantity - l.quantity_shipped <> 0
  GROUP BY ALL
), k AS (
  SELECT company_name, location_code, item_no, variant_code FROM git
  UNION SELECT company_name, location_code, item_no, variant_code FROM sor
), x AS (
  SELECT k.*, git.q AS transit_qty, sor.q::DECIMAL(38,20) AS unshipped_qty, c.unit_cost,
         coalesce(vp.unit_price, ip.unit_price, c.current_active_price) AS price
  FROM k
  LEFT JOIN git ON git.company_name IS NOT DISTINCT FROM k.company_name AND git.location_code IS NOT DISTINCT FROM k.location_code
    AND git.item_no IS NOT DISTINCT FROM k.item_no AND git.variant_code IS NOT DISTINCT FROM k.variant_code
  LEFT JOIN sor ON sor.company_name IS NOT DISTINCT FROM k.company_name AND sor.location_code IS NOT DISTINCT FROM k.location_code
    AND sor.item_no IS NOT DISTINCT FROM k.item_no AND sor.variant_code IS NOT DISTINCT FROM k.variant_code
  LEFT JOIN c ON c.company_name = k.company_name AND c.no = k.item_no
  LEFT JOIN vp ON vp.company_name = k.company_name AND vp.item_no = k.item_no AND vp.variant_code = k.variant_code
  LEFT JOIN ip ON ip.company_name = k.company_name AND ip.item_no = k.item_no
)
SELECT company_name, location_code, item_no, variant_code,
  transit_qty, transit_qty::DOUBLE * unit_cost::DOUBLE AS transit_cost, transit_qty::DOUBLE * price::DOUBLE AS transit_retail,
  unshipped_qty, unshipped_qty::DOUBLE * unit_cost::DOUBLE AS unshipped_cost, unshipped_qty::DOUBLE * price::DOUBLE AS unshipped_retail
FROM x
