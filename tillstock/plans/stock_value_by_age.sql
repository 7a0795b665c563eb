WITH entry AS (
  SELECT *, coalesce(CASE WHEN regexp_full_match(posting_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(posting_date, '%Y-%m-%d') END,
                     CASE WHEN regexp_full_match(posting_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(posting_date, '%d/%m/%Y') END)::DATE AS day
  FROM (SELECT * FROM item_ledger_entries
        QUALIFY row_number() OVER (PARTITION BY company_name, entry_no ORDER BY system_row_version DESC NULLS LAST, extracted_at DESC NULLS LAST) = 1)
), left_over AS (
  SELECT *, sum(CASE WHEN quantity > 0 THEN quantity END) OVER (PARTITION BY company_name, location_code, item_no, variant_code
                                                               ORDER BY quantity > 0 DESC NULLS LAST, day NULLS LAST, entry_no)
            + coalesce(sum(CASE WHEN quantity < 0 THEN quantity END) OVER (PARTITION BY company_name, location_code, item_no, variant_code), 0) AS held
  FROM entry
), receipt AS (
  SELECT *, least(greatest(held, 0), quantity) AS still FROM left_over WHERE quantity > 0
), cost AS (
  SELECT company_name, item_ledger_entry_no AS entry_no, sum(coalesce(cost_amount_actual, 0)) + sum(coalesce(cost_amount_expected, 0)) AS c
  FROM (SELECT * FROM value_entries
        QUALIFY row_number() OVER (PARTITION BY company_name, entry_no ORDER BY system_row_version DESC NULLS LAST, extracted_at DESC NULLS LAST) = 1)
  GROUP BY ALL
)
SELECT company_name, location_code, item_no, variant_code,
       CASE WHEN day IS NULL THEN 9 WHEN DATE '2024-06-28' - day <= 30 THEN 1 WHEN DATE '2024-06-28' - day <= 90 THEN 2
            WHEN DATE '2024-06-28' - day <= 180 THEN 3 WHEN DATE '2024-06-28' - day <= 270 THEN 4 WHEN DATE '2024-06-28' - day <= 364 THEN 5
            WHEN DATE '2024-06-28' - day <= 544 THEN 6 WHEN DATE '2024-06-28' - day <= 728 THEN 7 ELSE 8 END AS age_sort,
       sum(still) AS quantity, sum((still::DOUBLE / quantity::DOUBLE * coalesce(c, 0)::DOUBLE)::DECIMAL(28,10))::DOUBLE AS value, count(*) AS receipts
FROM receipt LEFT JOIN cost USING (company_name, entry_no)
WHERE still > 0 GROUP BY ALL
