WITH RECURSIVE l AS (
  SELECT * FROM item_ledger_entries
  QUALIFY row_number() OVER (PARTITION BY company_name, entry_no
                             ORDER BY system_row_version DESC NULLS LAST, extracted_at DESC NULLS LAST) = 1
), nxt AS (
  SELECT a.company_name, a.entry_no, b.entry_no AS next_no
  FROM l a LEFT JOIN l b ON b.company_name = a.company_name AND b.entry_no = a.applies_to_entry
   AND a.applies_to_entry IS NOT NULL AND a.applies_to_entry <> 0
), walk(company_name, entry_no, cur, hops, seen) AS (
  SELECT company_name, entry_no, entry_no, 0, [entry_no] FROM nxt
  UNION ALL
  SELECT w.company_name, w.entry_no, n.next_no, w.hops + 1, list_append(w.seen, n.next_no)
  FROM walk w JOIN nxt n ON n.company_name = w.company_name AND n.entry_no = w.cur
  WHERE n.next_no IS NOT NULL AND NOT list_contains(w.seen, n.next_no)
)
SELECT company_name, entry_no, arg_max(cur, hops) AS root_entry_no, max(hops)::INTEGER AS hops
FROM walk GROUP BY company_name, entry_no
