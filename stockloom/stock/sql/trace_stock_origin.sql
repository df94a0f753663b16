-- Origins handed down from the entries without a parent; a loop is never reached that way.
WITH RECURSIVE links AS (
    SELECT e.company, e.entry_no, p.entry_no AS parent_no
    FROM load_item_ledger e
    JOIN load_item_ledger p ON p.company = e.company AND p.entry_no = nullif(e.applies_to_entry, 0)
), descent AS (
    SELECT company, entry_no, entry_no AS origin_entry_no, entry_type AS origin_entry_type,
           location_code AS origin_location_code, 0 AS hops
    FROM load_item_ledger ANTI JOIN links USING (company, entry_no)
    UNION ALL
    SELECT l.company, l.entry_no, origin_entry_no, origin_entry_type, origin_location_code, hops + 1
    FROM descent d JOIN links l ON l.company = d.company AND l.parent_no = d.entry_no
)
SELECT company, entry_no, origin_entry_no, origin_entry_type, origin_location_code, hops,
       hops IS NULL AS in_loop
FROM load_item_ledger LEFT JOIN descent USING (company, entry_no)
WHERE entry_type = 'Transfer' AND quantity > 0
