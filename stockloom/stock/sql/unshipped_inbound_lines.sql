-- Original lines of released transfers that are not shipped in full.
SELECT company, document_no, line_no, l.to_code AS location_code, item_no, variant_code,
       round(quantity - quantity_shipped)::BIGINT AS qty_unshipped
FROM load_transfer_line l JOIN load_transfer_header USING (company, document_no)
WHERE status = 'Released' AND derived_from_line_no = 0 AND quantity <> quantity_shipped
