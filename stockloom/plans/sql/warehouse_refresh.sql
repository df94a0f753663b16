-- The number of rows that each job of a refresh stores.
SELECT job_name, if(job_name LIKE 'load%', 'silver', 'gold') AS layer, row_count
FROM (
    SELECT 'load_companies_and_locations', count(*) FROM load_companies_and_locations
    UNION ALL SELECT 'load_store', count(*) FROM load_store
    UNION ALL SELECT 'load_store_location', count(*) FROM load_store_location
    UNION ALL SELECT 'load_item', count(*) FROM load_item
    UNION ALL SELECT 'load_item_variant', count(*) FROM load_item_variant
    UNION ALL SELECT 'load_sales_price', count(*) FROM load_sales_price
    UNION ALL SELECT 'load_item_ledger', count(*) FROM load_item_ledger
    UNION ALL SELECT 'load_value_entry', count(*) FROM load_value_entry
    UNION ALL SELECT 'load_pos_sale', count(*) FROM load_pos_sale
    UNION ALL SELECT 'load_pos_status', count(*) FROM load_pos_status
    UNION ALL SELECT 'load_lot', count(*) FROM load_lot
    UNION ALL SELECT 'load_reservation', count(*) FROM load_reservation
    UNION ALL SELECT 'load_purchase_header', count(*) FROM load_purchase_header
    UNION ALL SELECT 'load_purchase_line', count(*) FROM load_purchase_line
    UNION ALL SELECT 'load_sales_header', count(*) FROM load_sales_header
    UNION ALL SELECT 'load_sales_line', count(*) FROM load_sales_line
    UNION ALL SELECT 'load_transfer_header', count(*) FROM load_transfer_header
    UNION ALL SELECT 'load_transfer_line', count(*) FROM load_transfer_line
    UNION ALL SELECT 'load_credit_header', count(*) FROM load_credit_header
    UNION ALL SELECT 'load_credit_line', count(*) FROM load_credit_line
    UNION ALL SELECT 'dim_company', count(*) FROM dim_company
    UNION ALL SELECT 'dim_item', count(*) FROM dim_item
    UNION ALL SELECT 'dim_item_variant', count(*) FROM dim_item_variant
    UNION ALL SELECT 'dim_store', count(*) FROM dim_store
    UNION ALL SELECT 'dim_location', count(*) FROM dim_location
    UNION ALL SELECT 'item_ledger_fact', count(*) FROM item_ledger_fact
    UNION ALL SELECT 'credit_memo_fact', count(*) FROM credit_memo_fact
    UNION ALL SELECT 'weekly_item_pricing', count(*) FROM weekly_item_pricing
    UNION ALL SELECT 'weekly_closing_stock', count(*) FROM weekly_closing_stock
    UNION ALL SELECT 'current_stock', count(*) FROM current_stock
) counts(job_name, row_count)
