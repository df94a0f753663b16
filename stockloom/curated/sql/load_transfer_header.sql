-- Each transfer header as last delivered.
SELECT company, document_no, status, from_code, to_code, posting_date, due_date,
       batch_no, row_version, modified_at
FROM doc_header
WHERE doc_family = 'transfer'
QUALIFY row_number() OVER (
    PARTITION BY company, document_no ORDER BY batch_no DESC, row_version DESC) = 1
