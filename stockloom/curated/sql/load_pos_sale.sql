-- Each till line as last delivered.
SELECT *
FROM pos_sale
QUALIFY row_number() OVER (
    PARTITION BY company, store_no, terminal_no, transaction_no, line_no
    ORDER BY batch_no DESC, row_version DESC) = 1
