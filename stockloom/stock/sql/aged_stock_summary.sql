-- Stock keys with stock, totalled by division and ageing bands.
WITH totals AS (
    SELECT company, division, receipt_ageing, sold_ageing, count(*) AS key_count,
           sum(qty_on_hand)::DECIMAL(28, 4) AS qty_on_hand,
           sum(coalesce(cost_total, 0))::DECIMAL(28, 4) AS cost_total,
           sum(coalesce(qty_received, 0))::DECIMAL(28, 4) AS qty_received,
           sum(coalesce(qty_sold, 0))::DECIMAL(28, 4) AS qty_sold
    FROM stock_on_hand s
    NATURAL JOIN stock_ageing
    NATURAL JOIN movement_history
    LEFT JOIN load_item USING (company, item_no)
    WHERE s.qty_on_hand > 0
    GROUP BY ALL
)
SELECT *, if(qty_received > 0, qty_sold::DOUBLE / qty_received::DOUBLE, NULL) AS sell_through
FROM totals
