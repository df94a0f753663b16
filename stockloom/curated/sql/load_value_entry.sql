-- Each cost entry as last delivered.
SELECT *
FROM value_entry
QUALIFY row_number() OVER (
    PARTITION BY company, entry_no ORDER BY batch_no DESC, row_version DESC) = 1
