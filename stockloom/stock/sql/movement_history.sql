-- Dates and lifetime quantities of each kind of movement, and the time since.
WITH kinds AS (
    SELECT *, entry_type || '/' || document_type AS kind FROM dated_ledger_entries
), history AS (
    SELECT company, location_code, item_no, variant_code,
           min(day) FILTER (quantity > 0) AS first_receipt_date,
           max(day) FILTER (kind IN ('Purchase/ ', 'Transfer/Transfer_x0020_Receipt')
                            OR entry_type = 'Positive_x0020_Adjmt_x002E_') AS last_receipt_date,
           max(day) FILTER (kind IN ('Sale/_x0020_', 'Sale/Sales_x0020_Shipment'))
               AS last_sold_date,
           max(day) FILTER (kind = 'Transfer/Transfer_x0020_Shipment') AS last_transfer_date,
           (sum(quantity) FILTER (
               kind IN ('Transfer/Transfer_x0020_Receipt', 'Positive_x0020_Adjmt_x002E_/ ')
               OR entry_type = 'Purchase'))::DECIMAL(28, 4) AS qty_received,
           (-sum(quantity) FILTER (entry_type = 'Sale'))::DECIMAL(28, 4) AS qty_sold
    FROM kinds
    GROUP BY ALL
)
SELECT *,
       (DATE '2024-06-12' - last_sold_date)::INT AS days_since_sold,
       (DATE '2024-06-12' - last_transfer_date)::INT AS days_since_transfer,
       floor((DATE '2024-06-16' - first_receipt_date) / 7)::INT AS weeks_exposed,
       floor((DATE '2024-06-16' - last_receipt_date) / 7)::INT AS weeks_since_receipt
FROM history
