WITH snap AS (
WITH l AS (
  SELECT *,
    CASE WHEN regexp_full_match(posting_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(posting_date, '%Y-%m-%d')::DATE
         WHEN regexp_full_match(posting_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(posting_date, '%d/%m/%Y')::DATE END AS d
  FROM item_ledger_entries
  QUALIFY row_number() OVER (PARTITION BY company_name, entry_no
                             ORDER BY system_row_version DESC NULLS LAST, extracted_at DESC NULLS LAST) = 1
), v AS (
  SELECT * FROM value_entries
  QUALIFY row_number() OVER (PARTITION BY company_name, entry_no
                             ORDER BY system_row_version DESC NULLS LAST, extracted_at DESC NULLS LAST) = 1
), r AS (
  SELECT company_name, location_code, item_no, variant_code, item_ledger_entry_no,
         sum(cost_amount_actual) AS a, sum(cost_amount_expected) AS e
  FROM v GROUP BY ALL
), lr AS (
  SELECT l.company_name, l.location_code, l.item_no, l.variant_code, date_trunc('week', l.d)::DATE AS wk,
         l.quantity, r.a, r.e
  FROM l LEFT JOIN r
    ON r.company_name = l.company_name AND r.item_no = l.item_no AND r.location_code = l.location_code
   AND r.variant_code = l.variant_code AND r.item_ledger_entry_no = l.entry_no
  WHERE l.d IS NOT NULL
), keys AS (
  SELECT company_name, location_code, item_no, variant_code, min(wk) AS first_wk FROM lr GROUP BY ALL
), grid AS (
  SELECT k.company_name, k.location_code, k.item_no, k.variant_code, g.w::DATE AS week_start
  FROM keys k, LATERAL (SELECT unnest(generate_series(k.first_wk, DATE '2024-06-24', INTERVAL 7 DAY)) AS w) g
  WHERE k.first_wk <= DATE '2024-06-24'
), wk AS (
  SELECT g.company_name, g.location_code, g.item_no, g.variant_code, g.week_start,
    coalesce((SELECT sum(quantity) FROM lr WHERE lr.company_name IS NOT DISTINCT FROM g.company_name
        AND lr.location_code IS NOT DISTINCT FROM g.location_code AND lr.item_no IS NOT DISTINCT FROM g.item_no
        AND lr.variant_code IS NOT DISTINCT FROM g.variant_code AND lr.wk = g.week_start), 0) AS qty,
    coalesce((SELECT sum(a + e) FROM lr WHERE lr.company_name IS NOT DISTINCT FROM g.company_name
        AND lr.location_code IS NOT DISTINCT FROM g.location_code AND lr.item_no IS NOT DISTINCT FROM g.item_no
        AND lr.variant_code IS NOT DISTINCT FROM g.variant_code AND lr.wk = g.week_start), 0) AS cost,
    coalesce((SELECT sum(a) FROM lr WHERE lr.company_name IS NOT DISTINCT FROM g.company_name
        AND lr.location_code IS NOT DISTINCT FROM g.location_code AND lr.item_no IS NOT DISTINCT FROM g.item_no
        AND lr.variant_code IS NOT DISTINCT FROM g.variant_code AND lr.wk = g.week_start), 0) AS cost_actual,
    (SELECT sum(quantity) FROM lr WHERE lr.company_name IS NOT DISTINCT FROM g.company_name
        AND lr.location_code IS NOT DISTINCT FROM g.location_code AND lr.item_no IS NOT DISTINCT FROM g.item_no
        AND lr.variant_code IS NOT DISTINCT FROM g.variant_code AND lr.wk <= g.week_start) AS closing_qty
  FROM grid g
), p AS (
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
), c AS (
  SELECT * FROM item_cards
  QUALIFY row_number() OVER (PARTITION BY company_name, no
                             ORDER BY system_row_version DESC NULLS LAST, extracted_at DESC NULLS LAST) = 1
), vv AS (
  SELECT * FROM item_variants
  QUALIFY row_number() OVER (PARTITION BY company_name, item_no, variant
                             ORDER BY system_row_version DESC NULLS LAST, extracted_at DESC NULLS LAST) = 1
), days AS (
  SELECT d::DATE AS date_day FROM range(DATE '2023-06-01', DATE '2024-07-28' + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)
  WHERE isodow(d) = 6
), pr AS (
  SELECT vv.company_name, days.date_day, vv.item_no, vv.variant AS variant_code,
    coalesce((SELECT unit_price FROM iv WHERE iv.company_name = vv.company_name AND iv.item_no = vv.item_no
              AND iv.variant_code = '' AND iv.s IS NOT NULL AND iv.e IS NOT NULL AND days.date_day >= iv.s
              AND (days.date_day <= iv.e OR iv.e = DATE '1753-01-01') ORDER BY iv.s DESC LIMIT 1), c.unit_price) AS ip,
    (SELECT unit_price FROM iv WHERE iv.company_name = vv.company_name AND iv.item_no = vv.item_no
              AND iv.variant_code = vv.variant AND iv.variant_code <> '' AND iv.s IS NOT NULL AND iv.e IS NOT NULL
              AND days.date_day >= iv.s AND (days.date_day <= iv.e OR iv.e = DATE '0001-01-01')
              ORDER BY iv.s DESC LIMIT 1) AS vp
  FROM vv CROSS JOIN days LEFT JOIN c ON c.company_name = vv.company_name AND c.no = vv.item_no
)
SELECT wk.*, pr.ip AS item_price, coalesce(pr.vp, pr.ip) AS variant_price
FROM wk LEFT JOIN pr ON pr.company_name = wk.company_name AND pr.item_no = wk.item_no
  AND pr.variant_code = wk.variant_code AND date_trunc('week', pr.date_day)::DATE = wk.week_start
)
SELECT company_name, location_code, item_no, variant_code,
  coalesce(max(closing_qty) FILTER (WHERE week_start = DATE '2024-06-24'), 0) AS close0,
  coalesce(max(closing_qty) FILTER (WHERE week_start = DATE '2024-06-17'), 0) AS close1,
  coalesce(max(closing_qty) FILTER (WHERE week_start = DATE '2024-06-10'), 0) AS close2,
  coalesce(max(closing_qty) FILTER (WHERE week_start = DATE '2024-06-03'), 0) AS close3,
  coalesce(max(closing_qty) FILTER (WHERE week_start = DATE '2024-05-27'), 0) AS close4,
  coalesce(max(closing_qty) FILTER (WHERE week_start = DATE '2024-05-20'), 0) AS close5,
  coalesce(max(closing_qty) FILTER (WHERE week_start = DATE '2024-05-13'), 0) AS close6,
  coalesce(max(closing_qty) FILTER (WHERE week_start = DATE '2024-05-06'), 0) AS close7,
  (coalesce(max(closing_qty) FILTER (WHERE week_start = DATE '2024-06-24'), 0)
   + coalesce(max(closing_qty) FILTER (WHERE week_start = DATE '2024-06-17'), 0)
   + coalesce(max(closing_qty) FILTER (WHERE week_start = DATE '2024-06-10'), 0)
   + coalesce(max(closing_qty) FILTER (WHERE week_start = DATE '2024-06-03'), 0)
   + coalesce(max(closing_qty) FILTER (WHERE week_start = DATE '2024-05-27'), 0)
   + coalesce(max(closing_qty) FILTER (WHERE week_start = DATE '2024-05-20'), 0)
   + coalesce(max(closing_qty) FILTER (WHERE week_start = DATE '2024-05-13'), 0)
   + coalesce(max(closing_qty) FILTER (WHERE week_start = DATE '2024-05-06'), 0))::DOUBLE / 8 AS mean_close,
  count(*) FILTER (WHERE closing_qty > 0) AS weeks_with_stock
FROM snap GROUP BY ALL
