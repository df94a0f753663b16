-- Each link after walking through its batches, updating only on a watched difference.
WITH RECURSIVE per_batch AS (
    SELECT company, store_no, location_code, unit_name, location_name, sales_location,
           batch_no, row_version, modified_at
    FROM org_unit
    WHERE unit_kind = 'link'
    QUALIFY row_number() OVER (
        PARTITION BY company, store_no, location_code, batch_no
        ORDER BY row_version DESC NULLS LAST) = 1
), arrivals AS (
    SELECT [company, store_no, location_code] AS link, p AS sent,
           row_number() OVER (PARTITION BY link ORDER BY batch_no) AS turn
    FROM per_batch p
), walk AS (
    SELECT link, turn, sent AS kept FROM arrivals WHERE turn = 1
    UNION ALL
    SELECT a.link, a.turn,
           if(sent.row_version <> kept.row_version
              OR sent.unit_name <> kept.unit_name
              OR sent.location_name <> kept.location_name
              OR coalesce(sent.sales_location, '') <> coalesce(kept.sales_location, '')
              OR coalesce(sent.modified_at, TIMESTAMP '1900-01-01')
                 <> coalesce(kept.modified_at, TIMESTAMP '1900-01-01'), sent, kept)
    FROM walk w JOIN arrivals a ON a.link = w.link AND a.turn = w.turn + 1
)
SELECT unnest(kept) FROM (SELECT * FROM walk QUALIFY turn = max(turn) OVER (PARTITION BY link))
