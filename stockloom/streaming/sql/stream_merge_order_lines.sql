-- The newest version of each order line, as first delivered.
SELECT company, doc_family, document_type, document_no, line_no, item_no, variant_code,
       location_code, from_code, to_code, quantity, outstanding_quantity, quantity_shipped,
       quantity_received, amount, batch_no, row_version
FROM doc_line
WHERE doc_family IN ('sales', 'purchase', 'transfer')
QUALIFY row_number() OVER (
    PARTITION BY company, doc_family, document_type, document_no, line_no
    ORDER BY row_version DESC, batch_no) = 1
