-- Each movement as last delivered, with spaces restored in its tracking label.
SELECT * REPLACE (replace(item_tracking, '_x0020_', ' ') AS item_tracking)
FROM item_ledger
QUALIFY row_number() OVER (
    PARTITION BY company, entry_no ORDER BY batch_no DESC, row_version DESC) = 1
