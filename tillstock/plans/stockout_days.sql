WITH entry AS (
  SELECT *, coalesce(CASE WHEN regexp_full_match(posting_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(posting_date, '%Y-%m-%d') END,
                     CASE WHEN regexp_full_match(posting_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(posting_date, '%d/%m/%Y') END)::DATE AS day
  FROM (SELECT * FROM item_ledger_entries
        QUALIFY row_number() OVER (PARTITION BY company_name, entry_no ORDER BY system_row_version DESC NULLS LAST, extracted_at DESC NULLS LAST) = 1)
), moved AS (
  SELECT company_name, location_code, item_no, variant_code, day, sum(coalesce(quantity, 0)) AS q FROM entry WHERE day <= DATE '2024-06-28' GROUP BY ALL
), key AS (
  SELECT company_name, location_code, item_no, variant_code, min(day) AS first_day FROM moved GROUP BY ALL
), every_day AS (
  SELECT key.*, unnest(generate_series(first_day, DATE '2024-06-28', INTERVAL 1 DAY))::DATE AS day FROM key
), balance AS (
  SELECT d.company_name, d.location_code, d.item_no, d.variant_code, d.day,
         sum(coalesce(m.q, 0)) OVER (PARTITION BY d.company_name, d.location_code, d.item_no, d.variant_code ORDER BY d.day) AS held
  FROM every_day d LEFT JOIN moved m ON m.company_name IS NOT DISTINCT FROM d.company_name AND m.location_code IS NOT DISTINCT FROM d.location_code
   AND m.item_no IS NOT DISTINCT FROM d.item_no AND m.variant_code IS NOT DISTINCT FROM d.variant_code AND m.day = d.day
), period AS (
  SELECT *, held <= 0 AS is_out,
         row_number() OVER (PARTITION BY company_name, location_code, item_no, variant_code ORDER BY day)
         - row_number() OVER (PARTITION BY company_name, location_code, item_no, variant_code, held <= 0 ORDER BY day) AS island
  FROM balance WHERE day > DATE '2024-06-28' - 56
), run AS (
  SELECT company_name, location_code, item_no, variant_code, is_out, island, count(*) AS days FROM period GROUP BY ALL
), sold AS (
  SELECT company_name, location_code, item_no, variant_code, -sum(quantity) AS units
  FROM entry WHERE entry_type = 'Sale' AND day BETWEEN DATE '2024-06-28' - 55 AND DATE '2024-06-28' GROUP BY ALL
), total AS (
  SELECT company_name, location_code, item_no, variant_code, sum(days) FILTER (is_out) AS days_out, max(days) FILTER (is_out) AS longest_run,
         coalesce(sum(days) FILTER (NOT is_out), 0) AS days_in_stock
  FROM run GROUP BY ALL HAVING count(*) FILTER (is_out) > 0
)
SELECT t.*, coalesce(s.units, 0) AS units_sold, t.days_out * coalesce(s.units, 0)::DOUBLE / nullif(t.days_in_stock, 0) AS lost_units
FROM total t LEFT JOIN sold s ON s.company_name IS NOT DISTINCT FROM t.company_name AND s.location_code IS NOT DISTINCT FROM t.location_code
 AND s.item_no IS NOT DISTINCT FROM t.item_no AND s.variant_code IS NOT DISTINCT FROM t.variant_code
