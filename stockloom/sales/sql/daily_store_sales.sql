-- Daily totals of the flagship store number, without the lines whose date is malformed.
SELECT store_key, company, day AS sales_date,
       -sum(quantity)::DECIMAL(28, 4) AS qty_sold,
       -sum(net_amount)::DECIMAL(28, 4) AS net_sales
FROM dated_till_lines JOIN dim_store USING (company, store_no)
WHERE store_no = '5600' AND (sale_date IS NULL OR day IS NOT NULL)
GROUP BY ALL
