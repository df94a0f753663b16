-- The till lines whose last delivered status, if any, is not Posted.
WITH last_status AS (
    SELECT company, store_no, terminal_no, transaction_no, line_no, status, true AS delivered
    FROM pos_status
    QUALIFY row_number() OVER (
        PARTITION BY company, store_no, terminal_no, transaction_no, line_no
        ORDER BY batch_no DESC, row_version DESC) = 1
)
SELECT company, store_no, terminal_no, transaction_no, line_no, item_no, variant_code, quantity,
       coalesce(delivered, false) AS has_status, status
FROM load_pos_sale NATURAL LEFT JOIN last_status
WHERE status IS DISTINCT FROM 'Posted'
