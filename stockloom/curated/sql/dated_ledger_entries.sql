-- The loaded movements with their day, if valid, and whether their stock key has all its parts.
SELECT e.*, day, location_code || item_no || variant_code IS NOT NULL AS whole_key
FROM load_item_ledger e LEFT JOIN valid_dates ON date_text = posting_date
