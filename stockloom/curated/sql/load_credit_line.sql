-- Each credit memo line from the last batch that changed it.
WITH per_batch AS (
    SELECT *, (coalesce(line_type, ''), coalesce(item_no, ''), coalesce(variant_code, ''),
               coalesce(location_code, ''), coalesce(store_code, ''), coalesce(quantity, 0),
               coalesce(unit_cost, 0), coalesce(unit_price, 0), coalesce(amount, 0), row_version,
               coalesce(modified_at, TIMESTAMP '1900-01-01')) AS watched
    FROM doc_line
    WHERE doc_family = 'credit'
    QUALIFY row_number() OVER (
        PARTITION BY company, document_no, line_no, batch_no ORDER BY row_version DESC) = 1
), written AS (
    SELECT * FROM per_batch
    QUALIFY watched IS DISTINCT FROM lag(watched) OVER (
        PARTITION BY company, document_no, line_no ORDER BY batch_no)
)
SELECT company, document_no, line_no, line_type, item_no, variant_code, location_code, store_code,
       quantity, unit_cost, unit_price, amount, batch_no, row_version, modified_at
FROM written
QUALIFY batch_no = max(batch_no) OVER (PARTITION BY company, document_no, line_no)
