-- A spell starts on a day that takes a positive balance to zero or below.
WITH balances AS (
    SELECT company, location_code, item_no, variant_code, day,
           sum(sum(coalesce(quantity, 0))) OVER (
               PARTITION BY company, location_code, item_no, variant_code ORDER BY day) AS balance
    FROM dated_ledger_entries
    WHERE whole_key AND day <= DATE '2024-06-12'
    GROUP BY company, location_code, item_no, variant_code, day
), spells AS (
    SELECT company, location_code, item_no, variant_code, day AS out_date,
           min(day) FILTER (balance > 0) OVER (
               in_time ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS restock_date
    FROM balances
    WINDOW in_time AS (PARTITION BY company, location_code, item_no, variant_code ORDER BY day)
    QUALIFY balance <= 0 AND lag(balance) OVER in_time > 0
)
SELECT s.*, (coalesce(restock_date, DATE '2024-06-13') - out_date)::INT AS days_out,
       min(balance)::DECIMAL(28, 4) AS lowest_balance
FROM spells s JOIN balances USING (company, location_code, item_no, variant_code)
WHERE day >= out_date AND day < coalesce(restock_date, DATE '2024-06-13')
GROUP BY ALL
