-- Units sold per week over the last nine weeks.
SELECT company, location_code, item_no, variant_code,
       date_trunc('week', day)::DATE AS week_start,
       week(day)::INT AS week_number,
       year(day)::INT AS sales_year,
       strftime(date_trunc('week', day), 'Week_%m_%d_%Y') AS week_label,
       -sum(quantity)::DECIMAL(28, 4) AS qty_sold
FROM till_lines_by_location
WHERE day BETWEEN DATE '2024-04-15' AND DATE '2024-06-16'
GROUP BY ALL
