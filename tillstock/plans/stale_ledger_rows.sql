SELECT a.company_name, a.entry_no, a.system_row_version, a.extracted_at,
       (SELECT max(b.system_row_version) FROM item_ledger_entries b
        WHERE b.company_name = a.company_name AND b.entry_no = a.entry_no AND b.extracted_at < a.extracted_at) AS newest_version
FROM item_ledger_entries a
WHERE EXISTS (SELECT 1 FROM item_ledger_entries b
              WHERE b.company_name = a.company_name AND b.entry_no = a.entry_no
                AND b.system_row_version > a.system_row_version AND b.extracted_at < a.extracted_at)
