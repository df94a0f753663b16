-- Each side of each reservation as last delivered.
SELECT *
FROM reservation_entry
QUALIFY row_number() OVER (
    PARTITION BY company, entry_no, is_positive ORDER BY batch_no DESC, row_version DESC) = 1
