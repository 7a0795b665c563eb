WITH lines AS (
  SELECT *, coalesce(try_strptime(date, '%Y-%m-%d'), try_strptime(date, '%d/%m/%Y'))::DATE AS d
  FROM pos_sales_entries
  QUALIFY row_number() OVER (PARTITION BY company_name, store_no, pos_terminal_no, transaction_no, line_no
                             ORDER BY system_row_version DESC NULLS LAST, extracted_at DESC NULLS LAST) = 1
), value_rows AS (
  SELECT * FROM value_entries
  QUALIFY row_number() OVER (PARTITION BY company_name, entry_no
                             ORDER BY system_row_version DESC NULLS LAST, extracted_at DESC NULLS LAST) = 1
), ledger AS (
  SELECT *, coalesce(try_strptime(posting_date, '%Y-%m-%d'), try_strptime(posting_date, '%d/%m/%Y'))::DATE AS d
  FROM item_ledger_entries
  QUALIFY row_number() OVER (PARTITION BY company_name, entry_no
                             ORDER BY system_row_version DESC NULLS LAST, extracted_at DESC NULLS LAST) = 1
), costs AS (
  SELECT l.company_name, l.item_no, l.entry_type, l.d,
         coalesce((SELECT sum(coalesce(v.cost_amount_actual, 0) + coalesce(v.cost_amount_expected, 0)) FROM value_rows v
                   WHERE v.company_name = l.company_name AND v.item_ledger_entry_no = l.entry_no), 0) AS cost
  FROM ledger l WHERE l.d <= DATE '2024-05-31'
), items AS (
  SELECT company_name, item_no FROM lines WHERE d <= DATE '2024-05-31' UNION SELECT company_name, item_no FROM costs
), month_ends AS (
  SELECT last_day(DATE '2023-06-01' + to_months(m::INT)) AS month_end FROM range(12) t(m)
), sold AS (
  SELECT company_name, item_no, sum(net_amount) AS net_sales FROM lines
  WHERE d BETWEEN DATE '2023-06-01' AND DATE '2024-05-31' GROUP BY ALL
), spent AS (
  SELECT company_name, item_no, -sum(cost) AS cost_of_sales FROM costs
  WHERE entry_type = 'Sale' AND d >= DATE '2023-06-01' GROUP BY ALL
), held AS (
  SELECT company_name, item_no, (sum(cost) / 12)::DOUBLE AS stock_value
  FROM costs JOIN month_ends ON d <= month_end GROUP BY ALL
), sums AS (
  SELECT i.company_name, i.item_no, coalesce(net_sales, 0) AS net_sales, coalesce(cost_of_sales, 0) AS cost_of_sales,
         coalesce(stock_value, 0) AS stock_value
  FROM items i
  LEFT JOIN sold s ON s.company_name IS NOT DISTINCT FROM i.company_name AND s.item_no IS NOT DISTINCT FROM i.item_no
  LEFT JOIN spent c ON c.company_name IS NOT DISTINCT FROM i.company_name AND c.item_no IS NOT DISTINCT FROM i.item_no
  LEFT JOIN held h ON h.company_name IS NOT DISTINCT FROM i.company_name AND h.item_no IS NOT DISTINCT FROM i.item_no
)
SELECT company_name, item_no, net_sales, cost_of_sales, net_sales - cost_of_sales AS gross_margin, stock_value,
       CASE WHEN stock_value > 0 THEN cost_of_sales::DOUBLE / stock_value END AS turnover,
       CASE WHEN stock_value > 0 THEN (net_sales - cost_of_sales)::DOUBLE / stock_value END AS margin_return
FROM sums
