-- Each store after walking through its batches, updating only on a watched difference.
WITH RECURSIVE per_batch AS (
    SELECT * FROM org_unit
    WHERE unit_kind = 'store'
    QUALIFY row_number() OVER (
        PARTITION BY company, store_no, batch_no
        ORDER BY row_version DESC NULLS LAST, location_code) = 1
), arrivals AS (
    SELECT company, store_no, p AS sent,
           row_number() OVER (PARTITION BY company, store_no ORDER BY batch_no) AS turn
    FROM per_batch p
), walk AS (
    SELECT company, store_no, turn, sent.batch_no AS first_batch, sent AS kept
    FROM arrivals WHERE turn = 1
    UNION ALL
    SELECT a.company, a.store_no, a.turn, first_batch,
           if(sent.row_version <> kept.row_version
              OR sent.modified_at <> kept.modified_at
              OR coalesce(sent.unit_name, '') <> coalesce(kept.unit_name, '')
              OR coalesce(sent.address, '') <> coalesce(kept.address, '')
              OR coalesce(sent.city, '') <> coalesce(kept.city, '')
              OR coalesce(sent.phone, '') <> coalesce(kept.phone, '')
              OR coalesce(sent.manager_id, '') <> coalesce(kept.manager_id, '')
              OR coalesce(sent.manager_name, '') <> coalesce(kept.manager_name, '')
              OR coalesce(sent.store_type, '') <> coalesce(kept.store_type, ''), sent, kept)
    FROM walk w
    JOIN arrivals a ON a.company = w.company AND a.store_no = w.store_no AND a.turn = w.turn + 1
), final AS (
    SELECT first_batch, unnest(kept) FROM (
        SELECT * FROM walk QUALIFY turn = max(turn) OVER (PARTITION BY company, store_no))
)
SELECT row_number() OVER (
           ORDER BY first_batch, left(md5(company || '|' || store_no), 3), company, store_no
       ) AS store_key,
       company, store_no, unit_name, address, city, phone, manager_id, manager_name, store_type,
       default_location, closed, batch_no, row_version, modified_at
FROM final
