-- Every version of each sales header, as last delivered.
SELECT company, document_type, document_no, status, party_no, location_code,
       posting_date, due_date, batch_no, row_version, modified_at
FROM doc_header
WHERE doc_family = 'sales'
QUALIFY row_number() OVER (
    PARTITION BY company, document_type, document_no, row_version ORDER BY batch_no DESC) = 1
