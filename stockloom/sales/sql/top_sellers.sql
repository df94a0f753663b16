-- Each store's ten best items of the trailing period, with the company's stock of them.
WITH sold AS (
    SELECT company, store_no, item_no,
           coalesce(-sum(quantity), 0)::DECIMAL(28, 4) AS qty_sold,
           -sum(net_amount)::DECIMAL(28, 4) AS net_sales
    FROM dated_till_lines
    WHERE item_no IS NOT NULL AND day BETWEEN DATE '2024-04-18' AND DATE '2024-06-12'
    GROUP BY ALL
), held AS (
    SELECT company, item_no, sum(quantity) AS stock FROM load_item_ledger GROUP BY ALL
)
SELECT company, store_no,
       (row_number() OVER (PARTITION BY company, store_no ORDER BY net_sales DESC, item_no))::INT
           AS sales_rank,
       item_no, qty_sold, net_sales, coalesce(stock, 0)::DECIMAL(28, 4) AS company_stock
FROM sold LEFT JOIN held USING (company, item_no)
WHERE net_sales > 0
QUALIFY sales_rank <= 10
