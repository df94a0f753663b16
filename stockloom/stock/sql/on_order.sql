-- Outstanding lines of released purchase orders that are still awaited.
SELECT company, l.location_code, item_no, variant_code,
       sum(outstanding_quantity)::DECIMAL(28, 4) AS qty_on_order,
       sum(outstanding_quantity::DECIMAL(20, 4) * unit_cost) AS cost_on_order,
       sum(outstanding_quantity::DECIMAL(20, 4) * unit_price) AS retail_on_order
FROM load_purchase_line l JOIN load_purchase_header USING (company, document_type, document_no)
WHERE outstanding_quantity > 0 AND document_type = 'Order' AND status = 'Released'
  AND retail_status IN ('New', 'Part. receipt', 'Sent')
GROUP BY ALL
