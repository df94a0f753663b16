-- Awaited purchase lines whose order has a real due date before the reporting date.
SELECT company, party_no AS vendor_no, count(DISTINCT document_no) AS orders,
       sum(outstanding_quantity)::DECIMAL(28, 4) AS qty_overdue,
       sum(outstanding_quantity::DECIMAL(20, 4) * unit_cost) AS cost_overdue,
       max(DATE '2024-06-12' - day)::INT AS most_days_late
FROM load_purchase_line
JOIN load_purchase_header USING (company, document_type, document_no)
JOIN valid_dates ON date_text = due_date
WHERE outstanding_quantity > 0 AND document_type = 'Order' AND status = 'Released'
  AND retail_status IN ('New', 'Part. receipt', 'Sent')
  AND year(day) >= 1900 AND day < DATE '2024-06-12'
GROUP BY ALL
