-- Weekly closing stock of known keys as columns. The mean is rounded in whole numbers.
WITH weeks AS (
    SELECT w.*, (DATE '2024-06-10' - strptime(date_id::VARCHAR, '%Y%m%d')::DATE) // 7 AS ago
    FROM weekly_closing_stock w JOIN dim_location USING (location_key)
    WHERE -9 NOT IN (location_key, item_key, variant_key)
)
SELECT company, location_code, item_no, variant_code,
       sum(if(ago = 0, closing_stock, 0))::DECIMAL(28, 4) AS closing_week_0,
       sum(if(ago = 1, closing_stock, 0))::DECIMAL(28, 4) AS closing_week_1,
       sum(if(ago = 2, closing_stock, 0))::DECIMAL(28, 4) AS closing_week_2,
       sum(if(ago = 3, closing_stock, 0))::DECIMAL(28, 4) AS closing_week_3,
       sum(if(ago = 4, closing_stock, 0))::DECIMAL(28, 4) AS closing_week_4,
       sum(if(ago = 5, closing_stock, 0))::DECIMAL(28, 4) AS closing_week_5,
       sum(if(ago = 6, closing_stock, 0))::DECIMAL(28, 4) AS closing_week_6,
       sum(if(ago = 7, closing_stock, 0))::DECIMAL(28, 4) AS closing_week_7,
       (sign(sum(closing_stock)) * 0.01
        * (((abs(sum(closing_stock)) * 10000)::HUGEINT // count(*) + 50) // 100))::DECIMAL(28, 2)
           AS closing_avg,
       count(*) FILTER (closing_stock > 0) AS weeks_with_stock
FROM weeks
GROUP BY ALL
