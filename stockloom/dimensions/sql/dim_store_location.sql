-- The links between stores and locations.
SELECT company, store_no, location_code FROM load_store_location
