WITH l AS (
  SELECT *,
    CASE WHEN regexp_full_match(posting_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(posting_date, '%Y-%m-%d')::DATE
         WHEN regexp_full_match(posting_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(posting_date, '%d/%m/%Y')::DATE END AS d
  FROM item_ledger_entries
  QUALIFY row_number() OVER (PARTITION BY company_name, entry_no
                             ORDER BY system_row_version DESC NULLS LAST, extracted_at DESC NULLS LAST) = 1
), o AS (
  SELECT company_name, location_code, item_no, variant_code, -sum(quantity) AS out_total
  FROM l WHERE quantity < 0 GROUP BY ALL
), i AS (
  SELECT *, sum(quantity) OVER (PARTITION BY company_name, location_code, item_no, variant_code
                                ORDER BY d ASC NULLS LAST, entry_no ASC
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_in
  FROM l WHERE quantity > 0
)
SELECT i.company_name, i.location_code, i.item_no, i.variant_code, i.entry_no, i.quantity, i.remaining_quantity,
       least(greatest(i.cum_in - coalesce(o.out_total, 0), 0), i.quantity) AS fifo_remaining
FROM i LEFT JOIN o
  ON o.company_name IS NOT DISTINCT FROM i.company_name AND o.location_code IS NOT DISTINCT FROM i.location_code
 AND o.item_no IS NOT DISTINCT FROM i.item_no AND o.variant_code IS NOT DISTINCT FROM i.variant_code
