WITH p AS (
  SELECT *,
    CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date, '%Y-%m-%d')::DATE
         WHEN regexp_full_match(date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(date, '%d/%m/%Y')::DATE END AS d
  FROM pos_sales_entries
  QUALIFY row_number() OVER (PARTITION BY company_name, store_no, pos_terminal_no, transaction_no, line_no
                             ORDER BY system_row_version DESC NULLS LAST, extracted_at DESC NULLS LAST) = 1
), s AS (
  SELECT * FROM stores
  QUALIFY row_number() OVER (PARTITION BY company_name, no
                             ORDER BY system_row_version DESC NULLS LAST, extracted_at DESC NULLS LAST) = 1
)
SELECT p.company_name AS _store_company, p.d AS sales_date, p.d::TIMESTAMP AS sales_ts,
       -sum(p.quantity) AS qty_sold, -sum(p.net_amount) AS net_amount
FROM p JOIN s ON s.company_name = p.company_name AND s.no = p.store_no
WHERE p.store_no = 'S101'
GROUP BY ALL
