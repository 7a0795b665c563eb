WITH l AS (
  SELECT *,
    CASE WHEN regexp_full_match(posting_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(posting_date, '%Y-%m-%d')::DATE
         WHEN regexp_full_match(posting_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(posting_date, '%d/%m/%Y')::DATE END AS d
  FROM item_ledger_entries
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
), m AS (
  SELECT l.company_name, l.location_code, l.item_no, l.variant_code,
         sum(l.quantity) AS qty_on_hand, sum(r.a + r.e) AS cost_total,
         max(l.d) FILTER (WHERE l.entry_type = 'Sale' AND l.document_type IN ('_x0020_', 'Sales_x0020_Shipment')) AS last_sale
  FROM l LEFT JOIN r
    ON r.company_name = l.company_name AND r.item_no = l.item_no AND r.location_code = l.location_code
   AND r.variant_code = l.variant_code AND r.item_ledger_entry_no = l.entry_no
  GROUP BY l.company_name, l.location_code, l.item_no, l.variant_code
)
SELECT company_name, location_code, item_no, variant_code, qty_on_hand, cost_total, last_sale,
       date_diff('day', last_sale, DATE '2024-06-28') AS days_since_sale
FROM m
WHERE qty_on_hand > 0 AND (last_sale IS NULL OR date_diff('day', last_sale, DATE '2024-06-28') > 180)
