WITH v AS (
  SELECT * FROM value_entries
  QUALIFY row_number() OVER (PARTITION BY company_name, entry_no
                             ORDER BY system_row_version DESC NULLS LAST, extracted_at DESC NULLS LAST) = 1
)
SELECT company_name, location_code, item_no, variant_code, item_ledger_entry_no,
       sum(valued_quantity) AS valued_quantity, sum(item_ledger_entry_quantity) AS item_ledger_entry_quantity,
       sum(invoiced_quantity) AS invoiced_quantity, sum(cost_amount_actual) AS cost_amount_actual,
       sum(cost_posted_to_gl) AS cost_posted_to_gl, sum(cost_amount_actual_acy) AS cost_amount_actual_acy,
       sum(cost_posted_to_gl_acy) AS cost_posted_to_gl_acy, sum(cost_amount_expected) AS cost_amount_expected,
       sum(cost_amount_expected_acy) AS cost_amount_expected_acy,
       sum(expected_cost_posted_to_gl) AS expected_cost_posted_to_gl,
       sum(exp_cost_posted_to_gl_acy) AS exp_cost_posted_to_gl_acy, sum(cost_amount_expected) AS expected_cost
FROM v
GROUP BY ALL
