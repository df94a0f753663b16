-- Stock on hand and in transit times unit cost and active price.
WITH valued AS (
    SELECT company, location_code, division,
           coalesce(qty_on_hand, 0) AS held, coalesce(qty_in_transit, 0) AS moving,
           coalesce(unit_cost, 0) AS cost,
           coalesce(own.unit_price, general.unit_price, i.unit_price) AS price
    FROM (SELECT * FROM stock_on_hand NATURAL FULL JOIN in_transit_quantity)
    LEFT JOIN load_item i USING (company, item_no)
    LEFT JOIN active_variant_price own USING (company, item_no, variant_code)
    LEFT JOIN active_item_price general USING (company, item_no)
    WHERE location_code || item_no || variant_code IS NOT NULL
)
SELECT company, location_code, division,
       sum(held)::DECIMAL(28, 4) AS qty_on_hand,
       sum(held * cost) AS cost_on_hand,
       sum(held * coalesce(price, 0)) AS retail_on_hand,
       sum(moving)::DECIMAL(28, 4) AS qty_in_transit,
       sum(moving * cost) AS cost_in_transit,
       sum(moving * coalesce(price, 0)) AS retail_in_transit,
       count(*) - count(price) AS unpriced_keys
FROM valued
GROUP BY ALL
