-- The newest version of each purchase line, as first delivered.
SELECT company, document_type, document_no, line_no, line_type, item_no, variant_code,
       location_code, quantity, outstanding_quantity, unit_cost, unit_price, amount,
       batch_no, row_version, modified_at
FROM doc_line
WHERE doc_family = 'purchase'
QUALIFY row_number() OVER (
    PARTITION BY company, document_type, document_no, line_no
    ORDER BY row_version DESC, batch_no) = 1
