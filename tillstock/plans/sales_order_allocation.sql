WITH h AS (
  SELECT * FROM document_headers WHERE source = 'Sales'
  QUALIFY row_number() OVER (PARTITION BY company_name, document_type, no ORDER BY system_row_version DESC NULLS LAST, extracted_at DESC NULLS LAST) = 1
), l AS (
  SELECT * FROM document_lines WHERE source = 'Sales'
  QUALIFY row_number() OVER (PARTITION BY company_name, document_type, document_no, line_no ORDER BY system_row_version DESC NULLS LAST, extracted_at DESC NULLS LAST) = 1
), e AS (
  SELECT * FROM item_ledger_entries
  QUALIFY row_number() OVER (PARTITION BY company_name, entry_no ORDER BY system_row_version DESC NULLS LAST, extracted_at DESC NULLS LAST) = 1
), s AS (
  SELECT company_name, location_code, item_no, variant_code, sum(quantity) AS qty FROM e GROUP BY ALL
), d AS (
  SELECT l.company_name, l.document_no, l.line_no, h.location_code, l.no AS item_no, l.variant_code, l.outstanding_quantity,
         greatest(coalesce(s.qty, 0), 0) AS qty,
         sum(l.outstanding_quantity) OVER (
           PARTITION BY l.company_name, h.location_code, l.no, l.variant_code
           ORDER BY coalesce(try_strptime(h.order_date, '%Y-%m-%d'), try_strptime(h.order_date, '%d/%m/%Y')) NULLS LAST,
                    l.document_no, l.line_no
           ROWS UNBOUNDED PRECEDING) AS demand
  FROM l JOIN h ON h.company_name = l.company_name AND h.document_type = l.document_type AND h.no = l.document_no
  LEFT JOIN s ON s.company_name = l.company_name AND s.location_code = h.location_code AND s.item_no = l.no
    AND s.variant_code = l.variant_code
  WHERE l.document_type = 'Order' AND h.status = 'Released' AND l.type = 'Item' AND l.outstanding_quantity > 0
)
SELECT company_name, document_no, line_no, location_code, item_no, variant_code, outstanding_quantity,
  least(outstanding_quantity, greatest(qty - demand + outstanding_quantity, 0)) AS allocated,
  outstanding_quantity - least(outstanding_quantity, greatest(qty - demand + outstanding_quantity, 0)) AS backordered
FROM d
