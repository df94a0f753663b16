-- Demand and supply laid end to end per stock key; a line takes what its stretch overlaps.
WITH newest AS (
    SELECT * FROM load_sales_header
    QUALIFY row_version = max(row_version) OVER (PARTITION BY company, document_type, document_no)
), lines AS (
    SELECT company, document_no, line_no, h.location_code, item_no, variant_code,
           if(year(day) >= 1900, day, NULL) AS due, outstanding_quantity
    FROM load_sales_line JOIN newest h USING (company, document_type, document_no)
    LEFT JOIN valid_dates ON date_text = due_date
    WHERE line_type = 'Item' AND outstanding_quantity > 0
      AND status = 'Released' AND document_type = 'Order'
), demand AS (
    SELECT *, sum(outstanding_quantity) OVER (
        PARTITION BY company, location_code, item_no, variant_code
        ORDER BY due NULLS LAST, document_no, line_no) AS demanded
    FROM lines
), sources AS (
    SELECT company, location_code, item_no, variant_code, false AS is_bought,
           DATE '2024-06-12' AS arrives, sum(quantity) AS quantity
    FROM load_item_ledger GROUP BY 1, 2, 3, 4
    UNION ALL
    SELECT company, l.location_code, item_no, variant_code, true,
           greatest(day, DATE '2024-06-12'), outstanding_quantity
    FROM load_purchase_line l JOIN load_purchase_header USING (company, document_type, document_no)
    LEFT JOIN valid_dates ON date_text = due_date
    WHERE document_type = 'Order' AND status = 'Released'
      AND retail_status IN ('New', 'Part. receipt', 'Sent')
), supply AS (
    SELECT *, sum(quantity) OVER (
        PARTITION BY company, location_code, item_no, variant_code
        ORDER BY is_bought, arrives ROWS UNBOUNDED PRECEDING) AS supplied
    FROM sources WHERE quantity > 0
), shares AS (
    SELECT company, document_no, line_no, is_bought, arrives,
           least(demanded, supplied)
               - greatest(demanded - outstanding_quantity, supplied - quantity) AS taken
    FROM demand JOIN supply USING (company, location_code, item_no, variant_code)
    WHERE taken > 0
)
SELECT company, document_no, line_no, location_code, item_no, variant_code, due AS due_date,
       outstanding_quantity,
       coalesce(sum(taken) FILTER (NOT is_bought), 0)::DECIMAL(28, 4) AS qty_from_stock,
       coalesce(sum(taken) FILTER (is_bought), 0)::DECIMAL(28, 4) AS qty_from_purchases,
       (outstanding_quantity - coalesce(sum(taken), 0))::DECIMAL(28, 4) AS qty_short,
       if(sum(taken) = outstanding_quantity, max(arrives), NULL) AS promise_date
FROM lines LEFT JOIN shares USING (company, document_no, line_no)
GROUP BY 1, 2, 3, 4, 5, 6, 7, 8
