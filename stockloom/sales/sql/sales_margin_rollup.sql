-- Every line counted once at each depth of the product hierarchy.
WITH lines AS (
    SELECT *, unnest([0, 1, 2, 3]) AS depth
    FROM dated_till_lines LEFT JOIN load_item USING (company, item_no)
)
SELECT company, date_trunc('month', day)::DATE AS sale_month, depth,
       if(depth >= 1, division, NULL) AS division,
       if(depth >= 2, category, NULL) AS category,
       if(depth >= 3, subcategory, NULL) AS subcategory,
       coalesce(-sum(quantity), 0)::DECIMAL(28, 4) AS qty_sold,
       coalesce(-sum(net_amount), 0)::DECIMAL(28, 4) AS net_sales,
       coalesce(sum(discount_amount), 0)::DECIMAL(28, 4) AS discount,
       sum(coalesce(cost_amount, 0) - coalesce(net_amount, 0))::DECIMAL(28, 4) AS margin,
       count(DISTINCT (store_no, terminal_no, transaction_no)) AS receipts
FROM lines
GROUP BY ALL
