-- Purchase lines that share company and number with a released return order.
SELECT company, l.location_code, item_no, variant_code,
       sum(quantity)::DECIMAL(28, 4) AS qty_purchase_return
FROM load_purchase_line l JOIN load_purchase_header h USING (company, document_no)
WHERE status = 'Released' AND h.document_type = 'Return Order'
GROUP BY ALL
HAVING qty_purchase_return <> 0
