-- The stock mart under the dimensions' own codes and names, with weekly closing stock.
SELECT company, known_location AS location_code, location_name, division, category, subcategory,
       known_item AS item_no, item_description, known_variant AS variant_code, colour, size_code,
       unit_price, qty_on_hand, qty_remaining, cost_actual, cost_expected, cost_total,
       qty_unposted, qty_on_sales_order, qty_on_transfer, qty_available, qty_quality_hold,
       qty_in_transit, cost_in_transit, retail_in_transit, qty_purchase_return, qty_reserved,
       qty_on_order, cost_on_order, retail_on_order, active_price, on_markdown,
       first_receipt_date, last_receipt_date, last_transfer_date, last_sold_date,
       days_since_sold, days_since_transfer, weeks_exposed, weeks_since_receipt,
       qty_unshipped, retail_unshipped, cost_unshipped, has_stock,
       qty_sold_56_days, qty_received, qty_sold, COLUMNS('_ageing'),
       closing_week_0, sold_week_0, closing_week_1, sold_week_1, closing_week_2, sold_week_2,
       closing_week_3, sold_week_3, closing_week_4, sold_week_4, closing_week_5, sold_week_5,
       closing_week_6, sold_week_6, closing_week_7, sold_week_7,
       sold_total, sold_weekly_avg, weeks_with_stock, weeks_with_sales
FROM described_stock
LEFT JOIN closing_stock_pivot USING (company, location_code, item_no, variant_code)
