-- Every giver against every taker, keeping the overlap of their running totals.
WITH balances AS (
    SELECT company, item_no, variant_code, location_code,
           greatest(sum(quantity), 0) - greatest(-sum(quantity) FILTER (
               entry_type = 'Sale' AND day BETWEEN DATE '2024-04-18' AND DATE '2024-06-12'), 0)
               AS surplus
    FROM dated_ledger_entries
    WHERE whole_key
    GROUP BY ALL
), queued AS (
    SELECT *, sum(abs(surplus)) OVER (
        PARTITION BY company, item_no, variant_code, sign(surplus)
        ORDER BY abs(surplus) DESC, location_code) AS reach
    FROM balances
)
SELECT company, item_no, variant_code, g.location_code AS from_code, t.location_code AS to_code,
       (least(g.reach, t.reach) - greatest(g.reach - g.surplus, t.reach + t.surplus)
       )::DECIMAL(28, 4) AS quantity
FROM queued g JOIN queued t USING (company, item_no, variant_code)
WHERE g.surplus > 0 AND t.surplus < 0 AND quantity > 0
