WITH b AS (
  SELECT * FROM store_locations
  QUALIFY row_number() OVER (PARTITION BY company_name, store_no, location_code
                             ORDER BY system_row_version DESC NULLS LAST, extracted_at DESC NULLS LAST) = 1
), l AS (
  SELECT * FROM locations
  QUALIFY row_number() OVER (PARTITION BY company_name, code
                             ORDER BY system_row_version DESC NULLS LAST, extracted_at DESC NULLS LAST) = 1
)
SELECT b.company_name, b.store_no, b.location_code, l.name AS location_name,
  CASE l.use_as_in_transit WHEN 'True' THEN 'YES' WHEN 'False' THEN 'NO' END AS git_location,
  CASE WHEN l.code LIKE '%LBY' THEN 'YES' ELSE 'NO' END AS lby_location,
  CASE l.use_adcs WHEN 'True' THEN 'YES' WHEN 'False' THEN 'NO' END AS use_adcs,
  CASE l.location_is_a_warehouse WHEN 'True' THEN 'YES' WHEN 'False' THEN 'No' END AS warehouse,
  CASE l.closed WHEN 'True' THEN 'CLOSED' WHEN 'False' THEN 'OPEN' END AS location_status
FROM b JOIN l ON l.company_name = b.company_name AND l.code = b.location_code
UNION ALL
SELECT 'UnKnown', NULL, 'UnKnown', 'UnKnown', 'UnKnown', 'UnKnown', 'UnKnown', 'UnKnown', 'UnKnown'
