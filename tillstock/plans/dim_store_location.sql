SELECT company_name, store_no, location_code FROM store_locations
QUALIFY row_number() OVER (PARTITION BY company_name, store_no, location_code
                           ORDER BY system_row_version DESC NULLS LAST, extracted_at DESC NULLS LAST) = 1
