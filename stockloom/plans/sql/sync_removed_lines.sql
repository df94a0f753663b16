-- A line's stays are its runs of consecutive extracts. Each keeps the greatest version seen in it.
WITH extracted AS (
    SELECT * FROM doc_line WHERE doc_family IN ('sales', 'purchase', 'transfer')
), extracts AS (
    SELECT batch_no, row_number() OVER (ORDER BY batch_no) AS place,
           lead(batch_no) OVER (ORDER BY batch_no) AS next_extract
    FROM (SELECT DISTINCT batch_no FROM extracted)
), sightings AS (
    SELECT *, place - dense_rank() OVER (
        PARTITION BY company, doc_family, document_type, document_no, line_no ORDER BY place) AS stay
    FROM extracted JOIN extracts USING (batch_no)
)
SELECT company, doc_family, document_type, document_no, line_no,
       min(batch_no) OVER one_stay AS added_in,
       first(next_extract) OVER (one_stay ORDER BY place DESC) AS removed_in,
       item_no, variant_code, quantity, outstanding_quantity, row_version
FROM sightings
WINDOW one_stay AS (PARTITION BY company, doc_family, document_type, document_no, line_no, stay)
QUALIFY row_number() OVER (one_stay ORDER BY row_version DESC, place) = 1
