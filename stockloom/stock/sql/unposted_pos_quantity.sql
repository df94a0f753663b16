-- Till lines without a matching status row, or once per match that is pending.
WITH counted AS (
    SELECT company, store_no, item_no, variant_code, quantity
    FROM load_pos_sale
    LEFT JOIN (SELECT *, true AS matched FROM load_pos_status)
        USING (company, store_no, transaction_no, line_no, item_no, variant_code)
    WHERE matched IS NULL OR status <> 'Posted'
)
SELECT c.company, location_code, item_no, variant_code,
       sum(quantity)::DECIMAL(28, 4) AS qty_unposted
FROM counted c LEFT JOIN dim_location d ON d.company = c.company AND location_code = c.store_no
GROUP BY ALL
