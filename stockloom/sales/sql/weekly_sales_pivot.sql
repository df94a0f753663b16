-- Weekly sales as columns. The mean is rounded in whole numbers, to keep it exact.
WITH aged AS (SELECT *, (DATE '2024-06-10' - week_start) // 7 AS ago FROM weekly_sales)
SELECT company, location_code, item_no, variant_code,
       sum(if(ago = 0, qty_sold, 0))::DECIMAL(28, 4) AS sold_week_0,
       sum(if(ago = 1, qty_sold, 0))::DECIMAL(28, 4) AS sold_week_1,
       sum(if(ago = 2, qty_sold, 0))::DECIMAL(28, 4) AS sold_week_2,
       sum(if(ago = 3, qty_sold, 0))::DECIMAL(28, 4) AS sold_week_3,
       sum(if(ago = 4, qty_sold, 0))::DECIMAL(28, 4) AS sold_week_4,
       sum(if(ago = 5, qty_sold, 0))::DECIMAL(28, 4) AS sold_week_5,
       sum(if(ago = 6, qty_sold, 0))::DECIMAL(28, 4) AS sold_week_6,
       sum(if(ago = 7, qty_sold, 0))::DECIMAL(28, 4) AS sold_week_7,
       sum(qty_sold)::DECIMAL(28, 4) AS sold_total,
       (sign(sold_total) * 0.01
        * (((abs(sold_total) * 10000)::HUGEINT // count(qty_sold) + 50) // 100))::DECIMAL(28, 2)
           AS sold_weekly_avg,
       count(*) FILTER (qty_sold > 0) AS weeks_with_sales
FROM aged
GROUP BY company, location_code, item_no, variant_code
