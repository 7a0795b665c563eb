WITH pos AS (
  SELECT *, coalesce(CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date, '%Y-%m-%d') END,
                     CASE WHEN regexp_full_match(date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(date, '%d/%m/%Y') END)::DATE AS day
  FROM (SELECT * FROM pos_sales_entries
        QUALIFY row_number() OVER (PARTITION BY company_name, store_no, pos_terminal_no, transaction_no, line_no
                                   ORDER BY system_row_version DESC NULLS LAST, extracted_at DESC NULLS LAST) = 1)
), listed AS (
  SELECT *, coalesce(CASE WHEN regexp_full_match(starting_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(starting_date, '%Y-%m-%d') END,
                     CASE WHEN regexp_full_match(starting_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(starting_date, '%d/%m/%Y') END)::DATE AS s,
            coalesce(CASE WHEN regexp_full_match(ending_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(ending_date, '%Y-%m-%d') END,
                     CASE WHEN regexp_full_match(ending_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(ending_date, '%d/%m/%Y') END)::DATE AS e
  FROM (SELECT * FROM sales_prices
        QUALIFY rank() OVER (PARTITION BY company_name, item_no, sales_type, sales_code, starting_date, currency_code, variant_code,
                                          unit_of_measure_code, minimum_quantity
                             ORDER BY system_row_version DESC NULLS LAST, extracted_at DESC NULLS LAST) = 1)
  WHERE sales_code = 'ALL' AND variant_code IS NOT NULL
), price AS (
  SELECT company_name, item_no, variant_code, s, e, unit_price FROM listed
  QUALIFY row_number() OVER (PARTITION BY company_name, item_no, variant_code, s
                             ORDER BY system_row_version DESC NULLS LAST, unit_price DESC NULLS LAST) = 1
), card AS (
  SELECT company_name, no AS item_no, unit_price FROM item_cards
  QUALIFY row_number() OVER (PARTITION BY company_name, no ORDER BY system_row_version DESC NULLS LAST, extracted_at DESC NULLS LAST) = 1
), variant_hit AS (
  SELECT pos.*, 'variant' AS price_source, price.s, price.unit_price FROM pos JOIN price
    ON pos.company_name = price.company_name AND pos.item_no = price.item_no AND pos.variant_code = price.variant_code
   AND price.variant_code <> '' AND pos.day >= price.s AND (pos.day <= price.e OR price.e = DATE '0001-01-01')
), rest AS (
  SELECT * FROM pos ANTI JOIN variant_hit USING (company_name, store_no, pos_terminal_no, transaction_no, line_no)
), item_hit AS (
  SELECT pos.*, 'item' AS price_source, price.s, price.unit_price FROM rest pos JOIN price
    ON pos.company_name = price.company_name AND pos.item_no = price.item_no
   AND price.variant_code = '' AND pos.day >= price.s AND (pos.day <= price.e OR price.e = DATE '1753-01-01')
), hit AS (
  SELECT * FROM variant_hit UNION ALL SELECT * FROM item_hit
), every AS (
  SELECT * FROM hit UNION ALL
  SELECT pos.*, 'card', NULL, card.unit_price
  FROM (SELECT * FROM pos ANTI JOIN hit USING (company_name, store_no, pos_terminal_no, transaction_no, line_no)) pos
  LEFT JOIN card ON card.company_name = pos.company_name AND card.item_no = pos.item_no
)
SELECT company_name, store_no, pos_terminal_no, transaction_no, line_no, day AS sale_date, item_no, variant_code, price_source,
       s AS list_start, unit_price AS list_price, price AS price_charged, price - unit_price AS difference
FROM every WHERE day IS NOT NULL
