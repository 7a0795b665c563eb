WITH entry AS (
  SELECT *, coalesce(CASE WHEN regexp_full_match(posting_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(posting_date, '%Y-%m-%d') END,
                     CASE WHEN regexp_full_match(posting_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(posting_date, '%d/%m/%Y') END)::DATE AS day
  FROM (SELECT * FROM item_ledger_entries
        QUALIFY row_number() OVER (PARTITION BY company_name, entry_no ORDER BY system_row_version DESC NULLS LAST, extracted_at DESC NULLS LAST) = 1)
), cost AS (
  SELECT company_name, item_ledger_entry_no AS entry_no, sum(coalesce(cost_amount_actual, 0)) + sum(coalesce(cost_amount_expected, 0)) AS actual
  FROM (SELECT * FROM value_entries
        QUALIFY row_number() OVER (PARTITION BY company_name, entry_no ORDER BY system_row_version DESC NULLS LAST, extracted_at DESC NULLS LAST) = 1)
  GROUP BY ALL
), valid AS (
  SELECT entry.company_name, entry.entry_no, card.system_row_version AS card_version, card.unit_cost
  FROM entry JOIN item_cards card ON card.company_name = entry.company_name AND card.no = entry.item_no AND card.system_modified_at::DATE <= entry.day
  QUALIFY row_number() OVER (PARTITION BY entry.company_name, entry.entry_no
                             ORDER BY card.system_row_version DESC NULLS LAST, card.extracted_at DESC NULLS LAST) = 1
)
SELECT company_name, entry_no, item_no, day AS posting_date, card_version, quantity, unit_cost,
       round(quantity::DOUBLE * unit_cost::DOUBLE, 6) AS standard_cost, round(actual, 6) AS actual_cost,
       round(round(actual, 6)::DOUBLE - round(quantity::DOUBLE * unit_cost::DOUBLE, 6), 6) AS variance
FROM entry LEFT JOIN cost USING (company_name, entry_no) LEFT JOIN valid USING (company_name, entry_no)
WHERE day IS NOT NULL
