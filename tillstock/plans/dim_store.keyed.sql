SELECT company_name, no AS store_no, name, city, location_code, store_type,
       CASE store_closed WHEN 'True' THEN 'CLOSED' WHEN 'False' THEN 'OPEN' END AS store_status
FROM stores
QUALIFY row_number() OVER (PARTITION BY company_name, no
                           ORDER BY system_row_version DESC NULLS LAST, extracted_at DESC NULLS LAST) = 1
UNION ALL
SELECT 'UnKnown', 'UnKnown', NULL, NULL, NULL, NULL, NULL
