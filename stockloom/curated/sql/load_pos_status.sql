-- Each posting state from the last batch that changed it.
WITH per_batch AS (
    SELECT *, (row_version, coalesce(item_no, ''), coalesce(variant_code, ''), coalesce(status, ''),
               coalesce(statement_no, ''), coalesce(modified_at, TIMESTAMP '1900-01-01')) AS watched
    FROM pos_status
    QUALIFY row_number() OVER (
        PARTITION BY company, store_no, terminal_no, transaction_no, line_no, batch_no
        ORDER BY row_version DESC) = 1
), written AS (
    SELECT * FROM per_batch
    QUALIFY watched IS DISTINCT FROM lag(watched) OVER (
        PARTITION BY company, store_no, terminal_no, transaction_no, line_no ORDER BY batch_no)
)
SELECT * EXCLUDE (watched)
FROM written
QUALIFY batch_no = max(batch_no) OVER (
    PARTITION BY company, store_no, terminal_no, transaction_no, line_no)
