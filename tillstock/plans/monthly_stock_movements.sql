WITH l AS (
  SELECT *,
    CASE WHEN regexp_full_match(posting_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(posting_date, '%Y-%m-%d')::DATE
         WHEN regexp_full_match(posting_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(posting_date, '%d/%m/%Y')::DATE END AS d
  FROM item_ledger_entries
  QUALIFY row_number() OVER (PARTITION BY company_name, entry_no
                             ORDER BY system_row_version DESC NULLS LAST, extracted_at DESC NULLS LAST) = 1
)
SELECT company_name, location_code, date_trunc('month', d)::DATE AS month, entry_type,
       coalesce(sum(quantity) FILTER (WHERE quantity > 0), 0) AS qty_in,
       coalesce(-sum(quantity) FILTER (WHERE quantity < 0), 0) AS qty_out,
       count(*) AS entries
FROM l WHERE d IS NOT NULL GROUP BY ALL
