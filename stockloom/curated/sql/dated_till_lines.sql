-- The loaded till lines, with a day that is null where the date is not valid.
SELECT s.*, day FROM load_pos_sale s LEFT JOIN valid_dates ON date_text = sale_date
