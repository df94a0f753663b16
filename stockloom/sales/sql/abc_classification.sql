-- Items by net sales, classed by the share that the items ahead of them hold.
WITH items AS (
    SELECT company, item_no, -sum(net_amount)::DECIMAL(28, 4) AS net_sales
    FROM load_pos_sale
    WHERE item_no IS NOT NULL
    GROUP BY ALL
    HAVING net_sales > 0
), ranked AS (
    SELECT *, row_number() OVER best_first AS sales_rank,
           (sum(net_sales) OVER best_first)::DECIMAL(28, 4) AS cumulative_sales,
           sum(net_sales) OVER (PARTITION BY company) AS whole
    FROM items
    WINDOW best_first AS (PARTITION BY company ORDER BY net_sales DESC, item_no)
)
SELECT * EXCLUDE (whole),
       CASE WHEN (cumulative_sales - net_sales) * 100 < whole * 80 THEN 'A'
            WHEN (cumulative_sales - net_sales) * 100 < whole * 95 THEN 'B'
            ELSE 'C' END AS abc_class
FROM ranked
