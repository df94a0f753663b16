-- Till lines, once for each location of their store.
SELECT s.company, d.location_code, item_no, variant_code, day, quantity
FROM dated_till_lines s
LEFT JOIN dim_store USING (company, store_no)
LEFT JOIN dim_location d USING (store_key)
