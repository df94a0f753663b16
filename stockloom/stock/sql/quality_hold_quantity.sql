-- Lots that await quality control.
SELECT company, last_location_code AS location_code, item_no, variant_code,
       sum(quantity)::DECIMAL(28, 4) AS qty_quality_hold
FROM load_lot
WHERE qc_required = 'True'
GROUP BY ALL
