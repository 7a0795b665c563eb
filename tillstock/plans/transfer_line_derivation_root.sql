WITH RECURSIVE l AS (
  SELECT * FROM transfer_lines
  QUALIFY row_number() OVER (PARTITION BY company_name, document_no, line_no
                             ORDER BY system_row_version DESC NULLS LAST, extracted_at DESC NULLS LAST) = 1
), nxt AS (
  SELECT a.company_name, a.document_no, a.line_no, b.line_no AS next_no
  FROM l a LEFT JOIN l b ON b.company_name = a.company_name AND b.document_no = a.document_no
   AND b.line_no = a.derived_from_line_no AND a.derived_from_line_no IS NOT NULL AND a.derived_from_line_no <> 0
), walk(company_name, document_no, line_no, cur, hops, seen) AS (
  SELECT company_name, document_no, line_no, line_no, 0, [line_no] FROM nxt
  UNION ALL
  SELECT w.company_name, w.document_no, w.line_no, n.next_no, w.hops + 1, list_append(w.seen, n.next_no)
  FROM walk w JOIN nxt n ON n.company_name = w.company_name AND n.document_no = w.document_no AND n.line_no = w.cur
  WHERE n.next_no IS NOT NULL AND NOT list_contains(w.seen, n.next_no)
)
SELECT company_name, document_no, line_no, arg_max(cur, hops) AS root_line_no, max(hops)::INTEGER AS hops
FROM walk GROUP BY ALL
