-- Value entries summed per movement and stock key.
SELECT company, location_code, item_no, variant_code, ledger_entry_no,
       sum(COLUMNS('_quantity$|^cost_|^expected_'))::DECIMAL(28, 4),
       sum(cost_expected)::DECIMAL(28, 4) AS expected_cost
FROM load_value_entry
GROUP BY company, location_code, item_no, variant_code, ledger_entry_no
