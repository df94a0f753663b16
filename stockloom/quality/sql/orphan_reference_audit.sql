-- Every referring value beside every value that it may name.
WITH used(reference_name, company, code) AS (
    SELECT 'pos_sale.item_no', company, item_no FROM load_pos_sale
    UNION ALL SELECT 'pos_sale.store_no', company, store_no FROM load_pos_sale
    UNION ALL SELECT 'item_ledger.item_no', company, item_no FROM load_item_ledger
    UNION ALL SELECT 'item_ledger.location_code', company, location_code FROM load_item_ledger
    UNION ALL SELECT 'value_entry.ledger_entry_no', company, ledger_entry_no::VARCHAR
              FROM load_value_entry
), known(reference_name, company, code) AS (
    SELECT unnest(['pos_sale.item_no', 'item_ledger.item_no']), company, item_no FROM item_card
    UNION SELECT 'pos_sale.store_no', company, store_no FROM org_unit WHERE unit_kind = 'store'
    UNION SELECT 'item_ledger.location_code', company, location_code
          FROM org_unit WHERE unit_kind = 'location'
    UNION SELECT 'value_entry.ledger_entry_no', company, entry_no::VARCHAR FROM item_ledger
)
SELECT reference_name, company, count(*) AS rows_checked,
       count(*) - count(u.code) AS null_rows,
       count(u.code) - count(k.code) AS orphan_rows,
       count(DISTINCT u.code) - count(DISTINCT k.code) AS orphan_values
FROM used u LEFT JOIN known k USING (reference_name, company, code)
GROUP BY ALL
