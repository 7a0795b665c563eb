SELECT company_name, system_row_version, no, description, base_unit_of_measure, unit_price, unit_cost,
       current_active_price, retail_product_description, division_code_description, item_category_description,
       blocked, system_modified_at
FROM item_cards
QUALIFY row_number() OVER (PARTITION BY company_name, no
                           ORDER BY system_row_version DESC NULLS LAST, extracted_at DESC NULLS LAST) = 1
