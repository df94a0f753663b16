-- The four weeks before and after each item's first public markdown.
WITH markdowns AS (
    SELECT company, item_no, min(starts) AS markdown_date
    FROM public_prices
    WHERE item_no IS NOT NULL AND on_markdown IN ('TRUE', 'True')
      AND starts BETWEEN '1900-01-01' AND '2024-06-12'
    GROUP BY ALL
), lines AS (
    SELECT company, item_no, day >= markdown_date AS is_after,
           -sum(quantity) AS qty, -sum(net_amount) AS sales,
           sum(coalesce(cost_amount, 0)) - sum(coalesce(net_amount, 0)) AS margin
    FROM markdowns JOIN dated_till_lines USING (company, item_no)
    WHERE day BETWEEN '1900-01-01' AND '2024-06-12' AND day - markdown_date BETWEEN -28 AND 27
    GROUP BY ALL
), openings AS (
    SELECT company, item_no, sum(quantity) AS stock
    FROM markdowns JOIN dated_ledger_entries USING (company, item_no)
    WHERE day >= '1900-01-01' AND day < markdown_date
    GROUP BY ALL
)
SELECT company, item_no, markdown_date,
       least(DATE '2024-06-13' - markdown_date, 28)::INT AS days_after,
       coalesce(stock, 0)::DECIMAL(28, 4) AS opening_stock,
       coalesce(b.qty, 0)::DECIMAL(28, 4) AS qty_before,
       coalesce(a.qty, 0)::DECIMAL(28, 4) AS qty_after,
       coalesce(b.sales, 0)::DECIMAL(28, 4) AS sales_before,
       coalesce(a.sales, 0)::DECIMAL(28, 4) AS sales_after,
       coalesce(b.margin, 0)::DECIMAL(28, 4) AS margin_before,
       coalesce(a.margin, 0)::DECIMAL(28, 4) AS margin_after,
       if(qty_before > 0, (qty_after::DOUBLE / days_after) / (qty_before::DOUBLE / 28), NULL) uplift,
       if(opening_stock > 0, qty_after::DOUBLE / opening_stock::DOUBLE, NULL) AS sell_through
FROM markdowns
LEFT JOIN openings USING (company, item_no)
LEFT JOIN (SELECT * FROM lines WHERE NOT is_after) b USING (company, item_no)
LEFT JOIN (SELECT * FROM lines WHERE is_after) a USING (company, item_no)
