-- Reserved demand whose source is no released document of any company.
WITH documents AS (
    SELECT document_no, status FROM load_transfer_header
    UNION SELECT document_no, status FROM load_sales_header
)
SELECT company, location_code, item_no, variant_code,
       abs(sum(quantity))::DECIMAL(28, 4) AS qty_reserved
FROM load_reservation
WHERE is_positive = 'False'
  AND source_id <> ALL (SELECT document_no FROM documents WHERE status = 'Released')
GROUP BY ALL
HAVING qty_reserved > 0
