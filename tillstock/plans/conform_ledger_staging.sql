SELECT company_name, entry_no, extracted_at, 'company_name' AS column_name, 'not_null' AS rule FROM item_ledger_entries WHERE company_name IS NULL
UNION ALL
SELECT company_name, entry_no, extracted_at, 'system_row_version' AS column_name, 'not_null' AS rule FROM item_ledger_entries WHERE system_row_version IS NULL
UNION ALL
SELECT company_name, entry_no, extracted_at, 'entry_no' AS column_name, 'not_null' AS rule FROM item_ledger_entries WHERE entry_no IS NULL
UNION ALL
SELECT company_name, entry_no, extracted_at, 'company_name', 'max_length' FROM item_ledger_entries WHERE length("company_name") > 30
UNION ALL
SELECT company_name, entry_no, extracted_at, 'item_no', 'max_length' FROM item_ledger_entries WHERE length("item_no") > 20
UNION ALL
SELECT company_name, entry_no, extracted_at, 'posting_date', 'max_length' FROM item_ledger_entries WHERE length("posting_date") > 30
UNION ALL
SELECT company_name, entry_no, extracted_at, 'entry_type', 'max_length' FROM item_ledger_entries WHERE length("entry_type") > 50
UNION ALL
SELECT company_name, entry_no, extracted_at, 'source_no', 'max_length' FROM item_ledger_entries WHERE length("source_no") > 20
UNION ALL
SELECT company_name, entry_no, extracted_at, 'document_no', 'max_length' FROM item_ledger_entries WHERE length("document_no") > 20
UNION ALL
SELECT company_name, entry_no, extracted_at, 'description', 'max_length' FROM item_ledger_entries WHERE length("description") > 100
UNION ALL
SELECT company_name, entry_no, extracted_at, 'location_code', 'max_length' FROM item_ledger_entries WHERE length("location_code") > 10
UNION ALL
SELECT company_name, entry_no, extracted_at, 'open', 'max_length' FROM item_ledger_entries WHERE length("open") > 10
UNION ALL
SELECT company_name, entry_no, extracted_at, 'positive', 'max_length' FROM item_ledger_entries WHERE length("positive") > 10
UNION ALL
SELECT company_name, entry_no, extracted_at, 'document_type', 'max_length' FROM item_ledger_entries WHERE length("document_type") > 50
UNION ALL
SELECT company_name, entry_no, extracted_at, 'variant_code', 'max_length' FROM item_ledger_entries WHERE length("variant_code") > 10
UNION ALL
SELECT company_name, entry_no, extracted_at, 'item_tracking', 'max_length' FROM item_ledger_entries WHERE length("item_tracking") > 50
