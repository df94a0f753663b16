-- Till sales less credited items since the trailing period began.
SELECT company, location_code, item_no, variant_code,
       -sum(quantity)::DECIMAL(28, 4) AS qty_sold_56_days
FROM (
    SELECT * FROM till_lines_by_location
    UNION ALL
    SELECT company, location_code, item_no, variant_code, posting_date, quantity
    FROM credit_memo_fact
    WHERE line_type = 'Item' AND quantity <> 0 AND location_code <> '')
WHERE day > DATE '2024-04-17'
GROUP BY ALL
