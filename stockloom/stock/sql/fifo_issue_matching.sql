-- Every issue against every receipt, keeping the overlap of their running totals.
WITH queued AS (
    SELECT *, sum(abs(quantity)) OVER (
        PARTITION BY company, location_code, item_no, variant_code, sign(quantity)
        ORDER BY day, entry_no) AS reach
    FROM dated_ledger_entries
    WHERE whole_key AND day IS NOT NULL AND quantity <> 0
), matched AS (
    SELECT company, location_code, item_no, variant_code,
           i.entry_no AS issue_entry_no, r.entry_no AS receipt_entry_no,
           least(r.reach, i.reach) - greatest(r.reach - r.quantity, i.reach + i.quantity) AS shared,
           (i.day - r.day)::INT AS days_held
    FROM queued i JOIN queued r USING (company, location_code, item_no, variant_code)
    WHERE i.quantity < 0 AND r.quantity > 0 AND shared > 0
), uncovered AS (
    SELECT company, location_code, item_no, variant_code, entry_no, NULL,
           -quantity - coalesce(covered, 0) AS shared, NULL
    FROM queued
    LEFT JOIN (SELECT company, issue_entry_no AS entry_no, sum(shared) AS covered
               FROM matched GROUP BY ALL) USING (company, entry_no)
    WHERE shared > 0
)
SELECT * EXCLUDE (shared, days_held), shared::DECIMAL(28, 4) AS quantity, days_held
FROM (FROM matched UNION ALL FROM uncovered)
