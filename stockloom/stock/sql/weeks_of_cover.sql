-- Cover and order quantity of the stock keys that sold in the trailing period.
WITH selling AS (
    SELECT t.*, coalesce(qty_on_hand, 0)::DECIMAL(28, 4) AS qty_on_hand,
           (coalesce(qty_in_transit, 0) + coalesce(qty_on_order, 0))::DECIMAL(28, 4) AS qty_inbound
    FROM trailing_net_sales t
    NATURAL LEFT JOIN stock_on_hand
    NATURAL LEFT JOIN in_transit_quantity
    NATURAL LEFT JOIN on_order
    WHERE qty_sold_56_days > 0 AND location_code || item_no || variant_code IS NOT NULL
)
SELECT *,
       if(qty_on_hand < 0, 0, (8 * qty_on_hand)::DOUBLE / qty_sold_56_days::DOUBLE)
           AS weeks_of_cover,
       greatest(0, ceil(qty_sold_56_days - qty_on_hand - qty_inbound))::BIGINT AS qty_to_order
FROM selling
