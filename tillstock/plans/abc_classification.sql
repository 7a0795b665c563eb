WITH lines AS (
  SELECT *, coalesce(try_strptime(date, '%Y-%m-%d'), try_strptime(date, '%d/%m/%Y'))::DATE AS d
  FROM pos_sales_entries
  QUALIFY row_number() OVER (PARTITION BY company_name, store_no, pos_terminal_no, transaction_no, line_no
                             ORDER BY system_row_version DESC NULLS LAST, extracted_at DESC NULLS LAST) = 1
), items AS (
  SELECT company_name, item_no, coalesce(sum(net_amount), 0) AS net_sales
  FROM lines WHERE d BETWEEN DATE '2024-06-28' - 364 AND DATE '2024-06-28' AND item_no IS NOT NULL
  GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER w AS sales_rank, sum(greatest(net_sales, 0)) OVER w - greatest(net_sales, 0) AS before,
         sum(greatest(net_sales, 0)) OVER (PARTITION BY company_name) AS total
  FROM items WINDOW w AS (PARTITION BY company_name ORDER BY net_sales DESC, item_no ROWS UNBOUNDED PRECEDING)
)
SELECT company_name, item_no, net_sales, sales_rank,
  CASE WHEN net_sales <= 0 THEN 'C' WHEN before < 0.8 * total THEN 'A' WHEN before < 0.95 * total THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
