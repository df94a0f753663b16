-- A mart that was moved to the reporting date is the one that a whole build gives for that date.
SELECT * FROM current_stock
