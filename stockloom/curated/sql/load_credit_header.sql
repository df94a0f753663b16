-- Each credit memo header as last delivered. The load never writes the gross profit.
SELECT company, document_no, party_no, location_code, posting_date, due_date,
       NULL::DECIMAL(18, 4) AS gross_profit, batch_no, row_version, modified_at
FROM doc_header
WHERE doc_family = 'credit'
QUALIFY row_number() OVER (
    PARTITION BY company, document_no ORDER BY batch_no DESC, row_version DESC) = 1
