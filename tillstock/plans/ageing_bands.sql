WITH l AS (
  SELECT *,
    CASE WHEN regexp_full_match(posting_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(posting_date, '%Y-%m-%d')::DATE
         WHEN regexp_full_match(posting_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(posting_date, '%d/%m/%Y')::DATE END AS d
  FROM item_ledger_entries
  QUALIFY row_number() OVER (PARTITION BY company_name, entry_no
                             ORDER BY system_row_version DESC NULLS LAST, extracted_at DESC NULLS LAST) = 1
), m AS (
  SELECT company_name, location_code, item_no, variant_code,
    date_diff('day', max(d) FILTER (WHERE (entry_type = 'Purchase' AND document_type = ' ')
                    OR (entry_type = 'Transfer' AND document_type = 'Transfer_x0020_Receipt')
                    OR entry_type = 'Positive_x0020_Adjmt_x002E_'), DATE '2024-06-28') AS ar,
    date_diff('day', max(d) FILTER (WHERE entry_type = 'Sale' AND document_type IN ('_x0020_', 'Sales_x0020_Shipment')), DATE '2024-06-28') AS asl,
    date_diff('day', max(d) FILTER (WHERE entry_type = 'Transfer' AND document_type = 'Transfer_x0020_Shipment'), DATE '2024-06-28') AS atr
  FROM l GROUP BY ALL
)
SELECT company_name, location_code, item_no, variant_code,
  CASE WHEN ar IS NULL THEN 'Not received yet' WHEN ar <= 30 THEN 'L_Rec (0-30D)' WHEN ar <= 90 THEN 'L_Rec (1-3M)'
       WHEN ar <= 180 THEN 'L_Rec (4-6M)' WHEN ar <= 270 THEN 'L_Rec (7-9M)' WHEN ar <= 364 THEN 'L_Rec (10-12M)'
       WHEN ar <= 544 THEN 'L_Rec (13-18M)' WHEN ar <= 728 THEN 'L_Rec (18-24M)' ELSE 'L_Rec (24M+)' END AS receipt_band,
  CASE WHEN ar IS NULL THEN 9 WHEN ar <= 30 THEN 1 WHEN ar <= 90 THEN 2 WHEN ar <= 180 THEN 3 WHEN ar <= 270 THEN 4
       WHEN ar <= 364 THEN 5 WHEN ar <= 544 THEN 6 WHEN ar <= 728 THEN 7 ELSE 8 END AS receipt_sort,
  CASE WHEN asl IS NULL THEN 'Not sold yet' WHEN asl <= 30 THEN 'L_Sold (0-30D)' WHEN asl <= 90 THEN 'L_Sold (1-3M)'
       WHEN asl <= 180 THEN 'L_Sold (4-6M)' WHEN asl <= 270 THEN 'L_Sold (7-9M)' WHEN asl <= 364 THEN 'L_Sold (10-12M)'
       WHEN asl <= 544 THEN 'L_Sold (13-18M)' WHEN asl <= 728 THEN 'L_Sold (18-24M)' ELSE 'L_Sold (24M+)' END AS sale_band,
  CASE WHEN asl IS NULL THEN 9 WHEN asl <= 30 THEN 1 WHEN asl <= 90 THEN 2 WHEN asl <= 180 THEN 3 WHEN asl <= 270 THEN 4
       WHEN asl <= 364 THEN 5 WHEN asl <= 544 THEN 6 WHEN asl <= 728 THEN 7 ELSE 8 END AS sale_sort,
  CASE WHEN atr IS NULL THEN 'Not transferred yet' WHEN atr <= 30 THEN 'L_TROut (0-30D)' WHEN atr <= 90 THEN 'L_TROut (1-3M)'
       WHEN atr <= 180 THEN 'L_TROut (4-6M)' WHEN atr <= 270 THEN 'L_TROut (7-9M)' WHEN atr <= 364 THEN 'L_TROut (10-12M)'
       WHEN atr <= 544 THEN 'L_TROut (13-18M)' WHEN atr <= 728 THEN 'L_TROut (18-24M)' ELSE 'L_TROut (24M+)' END AS transfer_band,
  CASE WHEN atr IS NULL THEN 9 WHEN atr <= 30 THEN 1 WHEN atr <= 90 THEN 2 WHEN atr <= 180 THEN 3 WHEN atr <= 270 THEN 4
       WHEN atr <= 364 THEN 5 WHEN atr <= 544 THEN 6 WHEN atr <= 728 THEN 7 ELSE 8 END AS transfer_sort
FROM m
