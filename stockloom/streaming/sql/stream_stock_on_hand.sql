-- The balance of the fully loaded ledger.
SELECT company, location_code, item_no, variant_code, count(*) AS entries,
       sum(coalesce(quantity, 0))::DECIMAL(28, 4) AS qty_on_hand,
       sum(coalesce(remaining_quantity, 0))::DECIMAL(28, 4) AS qty_remaining
FROM load_item_ledger
GROUP BY ALL
