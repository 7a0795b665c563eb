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
), iv AS (
  SELECT * FROM p WHERE sales_code = 'ALL' AND variant_code IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY company_name, item_no, variant_code, s
                             ORDER BY system_row_version DESC NULLS LAST, unit_price DESC NULLS LAST) = 1
), days AS (
  SELECT d::DATE AS date_day FROM range(DATE '2023-06-01', DATE '2024-07-28' + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)
  WHERE isodow(d) = 6
), v AS (
  SELECT * FROM item_variants
  QUALIFY row_number() OVER (PARTITION BY company_name, item_no, variant
                             ORDER BY system_row_version DESC NULLS LAST, extracted_at DESC NULLS LAST) = 1
), c AS (
  SELECT * FROM item_cards
  QUALIFY row_number() OVER (PARTITION BY company_name, no
                             ORDER BY system_row_version DESC NULLS LAST, extracted_at DESC NULLS LAST) = 1
), g AS (
  SELECT v.company_name, days.date_day, v.item_no, v.variant FROM v, days
), ip AS (
  SELECT g.company_name, g.date_day, g.item_no, g.variant, iv.unit_price
  FROM g JOIN iv ON iv.company_name = g.company_name AND iv.item_no = g.item_no AND iv.variant_code = ''
   AND iv.s IS NOT NULL AND iv.e IS NOT NULL
   AND g.date_day >= iv.s AND (g.date_day <= iv.e OR iv.e = DATE '1753-01-01')
  QUALIFY row_number() OVER (PARTITION BY g.company_name, g.date_day, g.item_no, g.variant ORDER BY iv.s DESC) = 1
), vp AS (
  SELECT g.company_name, g.date_day, g.item_no, g.variant, iv.unit_price
  FROM g JOIN iv ON iv.company_name = g.company_name AND iv.item_no = g.item_no AND iv.variant_code = g.variant
   AND iv.variant_code <> '' AND iv.s IS NOT NULL AND iv.e IS NOT NULL
   AND g.date_day >= iv.s AND (g.date_day <= iv.e OR iv.e = DATE '0001-01-01')
  QUALIFY row_number() OVER (PARTITION BY g.company_name, g.date_day, g.item_no, g.variant ORDER BY iv.s DESC) = 1
)
SELECT g.company_name, g.date_day, g.item_no, g.variant AS variant_code,
       coalesce(ip.unit_price, c.unit_price) AS item_price,
       coalesce(vp.unit_price, ip.unit_price, c.unit_price) AS variant_price
FROM g
LEFT JOIN ip ON ip.company_name = g.company_name AND ip.date_day = g.date_day AND ip.item_no = g.item_no
  AND ip.variant IS NOT DISTINCT FROM g.variant
LEFT JOIN vp ON vp.company_name = g.company_name AND vp.date_day = g.date_day AND vp.item_no = g.item_no
  AND vp.variant IS NOT DISTINCT FROM g.variant
LEFT JOIN c ON c.company_name = g.company_name AND c.no = g.item_no
