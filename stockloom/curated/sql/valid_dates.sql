-- Every date text in the staging tables that spells a real day exactly as yyyy-MM-dd.
WITH texts(date_text) AS (
    SELECT sale_date FROM pos_sale
    UNION SELECT unnest([posting_date, last_invoice_date, expiration_date]) FROM item_ledger
    UNION SELECT posting_date FROM value_entry
    UNION SELECT unnest([starting_date, ending_date]) FROM sales_price
    UNION SELECT unnest([posting_date, due_date]) FROM doc_header
)
SELECT date_text, try_cast(date_text AS DATE) AS day
FROM texts
WHERE length(date_text) = 10 AND day::VARCHAR = date_text
