-- Each movement date looked up in the table of bands.
WITH bands(place, band, youngest, oldest) AS (
    VALUES (1, '0-30D', -9999999, 30), (2, '1-3M', 31, 90), (3, '4-6M', 91, 180),
           (4, '7-9M', 181, 270), (5, '10-12M', 271, 364), (6, '13-18M', 365, 544),
           (7, '18-24M', 545, 728), (8, '24M+', 729, 9999999)
)
SELECT company, location_code, item_no, variant_code,
       coalesce('L_Rec (' || r.band || ')', 'Not received yet') AS receipt_ageing,
       coalesce(r.place, 9) AS receipt_ageing_rank,
       coalesce('L_Sold (' || s.band || ')', 'Not sold yet') AS sold_ageing,
       coalesce(s.place, 9) AS sold_ageing_rank,
       coalesce('L_TROut (' || t.band || ')', 'Not transferred yet') AS transfer_ageing,
       coalesce(t.place, 9) AS transfer_ageing_rank
FROM movement_history
LEFT JOIN bands r ON DATE '2024-06-12' - last_receipt_date BETWEEN r.youngest AND r.oldest
LEFT JOIN bands s ON days_since_sold BETWEEN s.youngest AND s.oldest
LEFT JOIN bands t ON days_since_transfer BETWEEN t.youngest AND t.oldest
