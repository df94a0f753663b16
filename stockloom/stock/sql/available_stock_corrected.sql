-- Availability from the newest headers, whole keys and each till line's own status.
WITH released_sales AS (
    SELECT * FROM load_sales_header
    QUALIFY row_version = max(row_version) OVER (PARTITION BY company, document_type, document_no)
        AND status = 'Released'
), released AS (
    SELECT company, document_no AS source_id FROM released_sales
    UNION SELECT company, document_no FROM load_transfer_header WHERE status = 'Released'
), ordered AS (
    SELECT company, h.location_code, item_no, variant_code,
           sum(outstanding_quantity * if(document_type = 'Order', 1, -1)) AS qty_on_sales_order
    FROM released_sales h JOIN load_sales_line USING (company, document_type, document_no)
    WHERE document_type IN ('Order', 'Return Order') AND line_type = 'Item'
    GROUP BY ALL
    HAVING sum(outstanding_quantity) <> 0
), returned AS (
    SELECT company, l.location_code, item_no, variant_code, quantity AS qty_purchase_return
    FROM load_purchase_line l JOIN load_purchase_header USING (company, document_type, document_no)
    WHERE status = 'Released' AND document_type = 'Return Order'
), reserved AS (
    SELECT company, location_code, item_no, variant_code, abs(sum(quantity)) AS qty_reserved
    FROM load_reservation ANTI JOIN released USING (company, source_id)
    WHERE is_positive = 'False'
    GROUP BY ALL
), unposted AS (
    SELECT company, default_location AS location_code, s.item_no, s.variant_code,
           quantity AS qty_unposted
    FROM load_pos_sale s
    LEFT JOIN load_pos_status USING (company, store_no, terminal_no, transaction_no, line_no)
    JOIN load_store USING (company, store_no)
    WHERE status IS DISTINCT FROM 'Posted'
), totals AS (
    SELECT company, location_code, item_no, variant_code,
           sum(coalesce(COLUMNS('^qty_'), 0))::DECIMAL(28, 4)
    FROM (SELECT company, location_code, item_no, variant_code, qty_on_hand FROM stock_on_hand
          UNION ALL BY NAME FROM unposted
          UNION ALL BY NAME FROM quality_hold_quantity
          UNION ALL BY NAME FROM outbound_transfer_quantity
          UNION ALL BY NAME FROM ordered
          UNION ALL BY NAME FROM returned
          UNION ALL BY NAME FROM reserved)
    WHERE location_code || item_no || variant_code IS NOT NULL
    GROUP BY company, location_code, item_no, variant_code
)
SELECT *, (qty_on_hand + qty_unposted - qty_quality_hold - qty_on_transfer - qty_on_sales_order
           - qty_purchase_return - qty_reserved)::DECIMAL(28, 4) AS qty_available
FROM totals
WHERE greatest(*COLUMNS('^qty_')) > 0 OR least(*COLUMNS('^qty_')) < 0
