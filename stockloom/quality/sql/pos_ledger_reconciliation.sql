-- Posted till lines against the ledger's till entries, per variant and month.
WITH sides AS (
    SELECT company, s.item_no, s.variant_code, day, quantity AS till, 0 AS ledger
    FROM dated_till_lines s
    JOIN load_pos_status USING (company, store_no, terminal_no, transaction_no, line_no)
    WHERE status = 'Posted'
    UNION ALL
    SELECT company, item_no, variant_code, day, 0, quantity
    FROM dated_ledger_entries
    WHERE entry_type = 'Sale' AND document_type IN ('', ' ', '_x0020_')
)
SELECT company, item_no, variant_code, date_trunc('month', day)::DATE AS sale_month,
       coalesce(sum(till), 0)::DECIMAL(28, 4) AS till_quantity,
       coalesce(sum(ledger), 0)::DECIMAL(28, 4) AS ledger_quantity,
       (till_quantity - ledger_quantity)::DECIMAL(28, 4) AS difference
FROM sides
GROUP BY company, item_no, variant_code, sale_month
HAVING difference <> 0
