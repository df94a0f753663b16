-- The detailed stock mart without company, product hierarchy and closing stock.
SELECT COLUMNS(lambda name: name NOT LIKE 'closing_week_%'
    AND name NOT IN ('company', 'division', 'category', 'subcategory', 'weeks_with_stock'))
FROM current_stock_detail
