-- Each active stock key with every measure and dimension attribute that the marts show.
WITH measures AS (
    SELECT *
    FROM available_stock
    NATURAL LEFT JOIN (SELECT * EXCLUDE (qty_on_hand) FROM stock_on_hand)
    NATURAL LEFT JOIN unshipped_inbound_lines
    NATURAL LEFT JOIN on_order
    NATURAL LEFT JOIN movement_history
    NATURAL LEFT JOIN stock_ageing
    NATURAL LEFT JOIN trailing_net_sales
    NATURAL LEFT JOIN weekly_sales_pivot
)
SELECT m.* REPLACE (
           coalesce(receipt_ageing, 'Not received yet') AS receipt_ageing,
           coalesce(receipt_ageing_rank, 9) AS receipt_ageing_rank,
           coalesce(sold_ageing, 'Not sold yet') AS sold_ageing,
           coalesce(sold_ageing_rank, 9) AS sold_ageing_rank,
           coalesce(transfer_ageing, 'Not transferred yet') AS transfer_ageing,
           coalesce(transfer_ageing_rank, 9) AS transfer_ageing_rank),
       location_key, d.location_code AS known_location, location_name,
       item_key, i.item_no AS known_item, item_description, division, category, subcategory,
       variant_key, v.variant_code AS known_variant, colour, size_code,
       coalesce(variant_unit_price, current_active_price) AS unit_price,
       coalesce(own.unit_price, general.unit_price, i.unit_price) AS active_price,
       coalesce(own.on_markdown, general.on_markdown) AS on_markdown,
       (qty_in_transit * unit_cost)::DECIMAL(38, 8) AS cost_in_transit,
       (qty_in_transit * active_price)::DECIMAL(38, 8) AS retail_in_transit,
       (qty_unshipped * unit_cost)::DECIMAL(38, 8) AS cost_unshipped,
       (qty_unshipped * active_price)::DECIMAL(38, 8) AS retail_unshipped
FROM measures m
LEFT JOIN dim_location d USING (company, location_code)
LEFT JOIN dim_item i USING (company, item_no)
LEFT JOIN dim_item_variant v USING (company, item_no, variant_code)
LEFT JOIN active_variant_price own USING (company, item_no, variant_code)
LEFT JOIN active_item_price general USING (company, item_no)
