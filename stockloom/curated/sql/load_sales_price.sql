-- Each price as last delivered, and every row that lacks part of its key.
SELECT *
FROM sales_price
QUALIFY item_no || sales_type || sales_code || starting_date || currency_code || variant_code
        || unit_code || minimum_quantity IS NULL
    OR row_number() OVER (
        PARTITION BY company, item_no, sales_type, sales_code, starting_date, currency_code,
            variant_code, unit_code, minimum_quantity
        ORDER BY batch_no DESC, row_version DESC) = 1
