-- Shipped less received at the receiving location, for transfers of any status.
SELECT company, coalesce(h.to_code, l.to_code) AS location_code, item_no, variant_code,
       sum(quantity_shipped - quantity_received)::DECIMAL(28, 4) AS qty_in_transit
FROM load_transfer_header h LEFT JOIN load_transfer_line l USING (company, document_no)
GROUP BY ALL
