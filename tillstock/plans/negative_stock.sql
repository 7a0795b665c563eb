WITH l AS (
  SELECT * FROM item_ledger_entries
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
)
SELECT l.company_name, l.location_code, l.item_no, l.variant_code,
       sum(l.quantity) AS qty_on_hand, sum(r.a + r.e) AS cost_total
FROM l LEFT JOIN r
  ON r.company_name = l.company_name AND r.item_no = l.item_no AND r.location_code = l.location_code
 AND r.variant_code = l.variant_code AND r.item_ledger_entry_no = l.entry_no
GROUP BY l.company_name, l.location_code, l.item_no, l.variant_code
HAVING sum(l.quantity) < 0
