-- Daily net sales as timestamp, value and series id.
SELECT sales_date::TIMESTAMP AS sales_time, net_sales, store_key, company FROM daily_store_sales
