-- Every month of an account against all its entries. Undated ones are put in a month before 1900.
WITH entries AS (
    SELECT company, location_code, item_no, posting_date, entry_type,
           coalesce(quantity, 0) AS qty, 0 AS cost
    FROM load_item_ledger
    UNION ALL
    SELECT v.company, v.location_code, v.item_no, v.posting_date, entry_type,
           0, coalesce(cost_actual, 0)::DECIMAL(28, 4) + coalesce(cost_expected, 0)
    FROM load_value_entry v
    LEFT JOIN load_item_ledger e ON e.company = v.company AND e.entry_no = v.ledger_entry_no
), placed AS (
    SELECT {'company': company, 'location_code': location_code, 'division': division} AS account,
           if(year(day) >= 1900, date_trunc('month', day)::DATE, DATE '1800-01-01') AS month,
           if(entry_type IN ('Purchase', 'Sale', 'Transfer'), lower(entry_type), 'other') AS kind,
           sum(qty) AS qty, sum(cost) AS cost
    FROM entries
    LEFT JOIN load_item USING (company, item_no)
    LEFT JOIN valid_dates ON date_text = posting_date
    WHERE day IS NULL OR day <= '2024-06-30'
    GROUP BY 1, 2, 3
), opened AS (
    SELECT account, coalesce(min(month) FILTER (year(month) >= 1900), DATE '2024-06-01') AS opens
    FROM placed GROUP BY account
), months AS (
    SELECT account,
           unnest(generate_series(opens, DATE '2024-06-01', INTERVAL 1 MONTH))::DATE AS stock_month
    FROM opened
)
SELECT account.company, account.location_code, account.division, stock_month,
       sum(if(month < stock_month, qty, 0))::DECIMAL(28, 4) qty_opening,
       sum(if(month = stock_month AND kind = 'purchase', qty, 0))::DECIMAL(28, 4) qty_purchase,
       sum(if(month = stock_month AND kind = 'sale', qty, 0))::DECIMAL(28, 4) qty_sale,
       sum(if(month = stock_month AND kind = 'transfer', qty, 0))::DECIMAL(28, 4) qty_transfer,
       sum(if(month = stock_month AND kind = 'other', qty, 0))::DECIMAL(28, 4) qty_other,
       sum(if(month <= stock_month, qty, 0))::DECIMAL(28, 4) qty_closing,
       sum(if(month < stock_month, cost, 0))::DECIMAL(28, 4) cost_opening,
       sum(if(month = stock_month AND kind = 'purchase', cost, 0))::DECIMAL(28, 4) cost_purchase,
       sum(if(month = stock_month AND kind = 'sale', cost, 0))::DECIMAL(28, 4) cost_sale,
       sum(if(month = stock_month AND kind = 'transfer', cost, 0))::DECIMAL(28, 4) cost_transfer,
       sum(if(month = stock_month AND kind = 'other', cost, 0))::DECIMAL(28, 4) cost_other,
       sum(if(month <= stock_month, cost, 0))::DECIMAL(28, 4) cost_closing,
       if(cost_opening + cost_closing > 0,
          -cost_sale::DOUBLE / ((cost_opening + cost_closing)::DOUBLE / 2), NULL) AS stock_turn
FROM months JOIN placed USING (account)
GROUP BY 1, 2, 3, 4
