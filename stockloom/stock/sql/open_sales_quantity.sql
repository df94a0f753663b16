-- Every released header version paired with every item line of the same number.
SELECT h.company, h.location_code, item_no, variant_code,
       sum(outstanding_quantity * if(h.document_type = 'Order', 1, -1))::DECIMAL(28, 4)
           AS qty_on_sales_order
FROM load_sales_header h JOIN load_sales_line USING (document_no)
WHERE status = 'Released' AND h.document_type IN ('Order', 'Return Order') AND line_type = 'Item'
GROUP BY ALL
HAVING sum(outstanding_quantity) <> 0
