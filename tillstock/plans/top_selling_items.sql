WITH p AS (
  SELECT *,
    CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date, '%Y-%m-%d')::DATE
         WHEN regexp_full_match(date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(date, '%d/%m/%Y')::DATE END AS d
  FROM pos_sales_entries
  QUALIFY row_number() OVER (PARTITION BY company_name, store_no, pos_terminal_no, transaction_no, line_no
                             ORDER BY system_row_version DESC NULLS LAST, extracted_at DESC NULLS LAST) = 1
), s AS (
  SELECT company_name, store_no, item_no, -sum(quantity) AS qty_sold FROM p
  WHERE d BETWEEN DATE '2024-06-01' AND DATE '2024-06-28' GROUP BY ALL HAVING -sum(quantity) > 0
)
SELECT company_name, store_no, rank, item_no, qty_sold FROM (
  SELECT *, row_number() OVER (PARTITION BY company_name, store_no ORDER BY qty_sold DESC, item_no ASC NULLS LAST)::INTEGER AS rank FROM s
) WHERE rank <= 10
