-- The newest version of each transfer line, as first delivered.
SELECT company, document_no, line_no, item_no, variant_code, from_code, to_code,
       derived_from_line_no, quantity, outstanding_quantity, quantity_shipped, quantity_received,
       batch_no, row_version, modified_at
FROM doc_line
WHERE doc_family = 'transfer'
QUALIFY row_number() OVER (
    PARTITION BY company, document_no, line_no ORDER BY row_version DESC, batch_no) = 1
