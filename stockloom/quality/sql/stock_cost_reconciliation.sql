-- Each booking of costs compared with the movement that it names.
SELECT c.company,
       CASE WHEN entry_no IS NULL THEN 'unknown_movement'
            WHEN c.location_code = e.location_code AND c.item_no = e.item_no
                 AND c.variant_code = e.variant_code
                THEN if(cost_actual IS NULL OR cost_expected IS NULL, 'incomplete', 'counted')
            ELSE 'other_stock_key' END AS outcome,
       count(*) AS bookings,
       sum(list_sum([0, cost_actual, cost_expected]))::DECIMAL(28, 4) AS cost_total
FROM ledger_entry_costs c
LEFT JOIN load_item_ledger e ON e.company = c.company AND entry_no = ledger_entry_no
GROUP BY ALL
