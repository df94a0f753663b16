-- The newest version of each purchase header, as first delivered.
SELECT company, document_type, document_no, status, retail_status, party_no, location_code,
       posting_date, due_date, batch_no, row_version, modified_at
FROM doc_header
WHERE doc_family = 'purchase'
QUALIFY row_number() OVER (
    PARTITION BY company, document_type, document_no ORDER BY row_version DESC, batch_no) = 1
