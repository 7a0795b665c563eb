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
)
SELECT company_name, item_no, NULL::VARCHAR AS variant_code, s AS starting_date, e AS ending_date, unit_price, on_markdown
FROM p
WHERE sales_code = 'ALL' AND variant_code IS NULL
  AND s <= DATE '2024-06-28' AND (e IS NULL OR e > DATE '2024-06-28')
QUALIFY row_number() OVER (PARTITION BY company_name, item_no
                           ORDER BY s DESC NULLS LAST, system_row_version DESC NULLS LAST, unit_price DESC NULLS LAST) = 1
