SELECT company_name, entry_no FROM item_ledger_entries
QUALIFY row_number() OVER (PARTITION BY company_name, entry_no
                           ORDER BY system_row_version DESC NULLS LAST, extracted_at DESC NULLS LAST) = 1
