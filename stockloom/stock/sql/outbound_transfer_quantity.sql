-- Outstanding quantity of released transfers at the sending location.
SELECT company, l.from_code AS location_code, item_no, variant_code,
       sum(outstanding_quantity)::DECIMAL(28, 4) AS qty_on_transfer
FROM load_transfer_line l JOIN load_transfer_header USING (company, document_no)
WHERE status = 'Released'
GROUP BY ALL
HAVING qty_on_transfer <> 0
