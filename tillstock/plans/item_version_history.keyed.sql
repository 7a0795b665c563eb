WITH v AS (
  SELECT * FROM item_cards
  QUALIFY row_number() OVER (PARTITION BY company_name, no, system_row_version ORDER BY extracted_at DESC) = 1
)
SELECT company_name, system_row_version, no, description, base_unit_of_measure, unit_price, unit_cost,
       current_active_price, retail_product_description, division_code_description, item_category_description,
       blocked, system_modified_at,
       system_row_version = max(system_row_version) OVER (PARTITION BY company_name, no) AS is_current
FROM v
