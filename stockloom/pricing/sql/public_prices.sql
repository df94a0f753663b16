-- The loaded public prices with parsed dates. The greatest priority wins among competitors.
SELECT p.*, s.day AS starts, e.day AS ends,
       {'starts': s.day, 'version': row_version, 'batch': batch_no} AS priority
FROM load_sales_price p
LEFT JOIN valid_dates s ON s.date_text = starting_date
LEFT JOIN valid_dates e ON e.date_text = ending_date
WHERE sales_code = 'ALL'
