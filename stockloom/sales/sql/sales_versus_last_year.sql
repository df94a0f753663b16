-- Monthly net sales with the sum since March and the same month a year earlier.
WITH months AS (
    SELECT company, store_no, date_trunc('month', day)::DATE AS sale_month,
           coalesce(-sum(net_amount), 0)::DECIMAL(28, 4) AS net_sales
    FROM dated_till_lines
    WHERE day IS NOT NULL
    GROUP BY ALL
)
SELECT m.*,
       (sum(m.net_sales) OVER (
           PARTITION BY m.company, m.store_no, year(m.sale_month - INTERVAL 2 MONTH)
           ORDER BY m.sale_month))::DECIMAL(28, 4) AS year_to_date,
       earlier.net_sales AS net_sales_last_year,
       if(earlier.net_sales > 0,
          (m.net_sales - earlier.net_sales)::DOUBLE / earlier.net_sales::DOUBLE, NULL) AS growth
FROM months m
LEFT JOIN months earlier ON earlier.company = m.company AND earlier.store_no = m.store_no
    AND earlier.sale_month + INTERVAL 1 YEAR = m.sale_month
