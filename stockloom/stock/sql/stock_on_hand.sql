-- Balances, with the costs that were booked to each movement's own stock key.
SELECT company, location_code, item_no, variant_code,
       sum(quantity)::DECIMAL(28, 4) AS qty_on_hand,
       sum(remaining_quantity)::DECIMAL(28, 4) AS qty_remaining,
       sum(c.cost_actual)::DECIMAL(28, 4) AS cost_actual,
       sum(c.cost_expected)::DECIMAL(28, 4) AS cost_expected,
       sum(c.cost_actual + c.cost_expected)::DECIMAL(28, 4) AS cost_total
FROM load_item_ledger
LEFT JOIN (SELECT *, ledger_entry_no AS entry_no FROM ledger_entry_costs) c
    USING (company, location_code, item_no, variant_code, entry_no)
GROUP BY ALL
