-- Each lot as last delivered, and every row that lacks part of its key.
SELECT *
FROM lot_info
QUALIFY item_no IS NULL OR variant_code IS NULL OR lot_no IS NULL
    OR row_number() OVER (
        PARTITION BY company, item_no, variant_code, lot_no
        ORDER BY batch_no DESC, row_version DESC) = 1
