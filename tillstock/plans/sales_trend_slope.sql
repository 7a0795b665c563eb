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
), ws AS (
  SELECT p.company_name, b.location_code, p.item_no, p.variant_code, date_trunc('week', p.d)::DATE AS week_start,
         weekofyear(p.d)::INTEGER AS week_number, year(p.d)::INTEGER AS year, -sum(p.quantity) AS qty
  FROM p LEFT JOIN b ON b.company_name = p.company_name AND b.store_no = p.store_no
  WHERE p.d BETWEEN DATE '2024-04-29' AND DATE '2024-06-30'
  GROUP BY ALL
), pv AS (
  SELECT company_name, location_code, item_no, variant_code,
    coalesce(sum(qty) FILTER (WHERE week_start = DATE '2024-06-24'), 0) AS wk0,
    coalesce(sum(qty) FILTER (WHERE week_start = DATE '2024-06-17'), 0) AS wk1,
    coalesce(sum(qty) FILTER (WHERE week_start = DATE '2024-06-10'), 0) AS wk2,
    coalesce(sum(qty) FILTER (WHERE week_start = DATE '2024-06-03'), 0) AS wk3,
    coalesce(sum(qty) FILTER (WHERE week_start = DATE '2024-05-27'), 0) AS wk4,
    coalesce(sum(qty) FILTER (WHERE week_start = DATE '2024-05-20'), 0) AS wk5,
    coalesce(sum(qty) FILTER (WHERE week_start = DATE '2024-05-13'), 0) AS wk6,
    coalesce(sum(qty) FILTER (WHERE week_start = DATE '2024-05-06'), 0) AS wk7,
    sum(qty) AS total, round(avg(qty), 2) AS mean, count(*) FILTER (WHERE qty > 0) AS weeks_with_sales
  FROM ws GROUP BY ALL
)
SELECT company_name, location_code, item_no, variant_code,
  ((7 - 3.5) * wk0 + (6 - 3.5) * wk1 + (5 - 3.5) * wk2 + (4 - 3.5) * wk3 + (3 - 3.5) * wk4 + (2 - 3.5) * wk5
   + (1 - 3.5) * wk6 + (0 - 3.5) * wk7)::DOUBLE / 42.0 AS slope,
  (wk0 + wk1 + wk2 + wk3 + wk4 + wk5 + wk6 + wk7)::DOUBLE / 8 AS mean_qty
FROM pv
