-- The measures joined on their stock key, which is all the columns that they share.
WITH joined AS (
    SELECT *
    FROM stock_on_hand
    NATURAL FULL JOIN outbound_transfer_quantity
    NATURAL FULL JOIN quality_hold_quantity
    NATURAL FULL JOIN open_sales_quantity
    NATURAL FULL JOIN (SELECT *, true AS has_transit FROM in_transit_quantity)
    NATURAL FULL JOIN (
        SELECT DISTINCT company, location_code, item_no, variant_code FROM unshipped_inbound_lines)
    NATURAL FULL JOIN purchase_return_quantity
    NATURAL FULL JOIN reserved_quantity
    NATURAL FULL JOIN on_order
    NATURAL FULL JOIN weekly_sales_pivot
    NATURAL LEFT JOIN (SELECT *, true AS has_unposted FROM unposted_pos_quantity)
)
SELECT company, location_code, item_no, variant_code, qty_on_hand, qty_quality_hold,
       qty_on_transfer, qty_on_sales_order, qty_unposted, qty_purchase_return, qty_reserved,
       qty_in_transit,
       list_sum([0, qty_on_hand, qty_unposted, qty_purchase_return, -qty_quality_hold,
                 -qty_on_transfer, -qty_on_sales_order, -qty_reserved])::DECIMAL(28, 4)
           AS qty_available,
       if(list_sum([qty_on_hand, qty_in_transit]) <> 0, 'YES', 'NO') AS has_stock
FROM joined
WHERE location_code || item_no || variant_code IS NOT NULL
  AND (has_transit OR has_unposted OR coalesce(qty_purchase_return, qty_reserved) IS NOT NULL
       OR greatest(abs(qty_available), abs(qty_on_hand), abs(qty_remaining), abs(cost_total)) > 0)
