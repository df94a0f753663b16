-- Each company and location as last delivered, numbered within its kind.
WITH latest AS (
    SELECT *, if(unit_kind = 'location', location_code, NULL) AS code,
           min(batch_no) OVER (PARTITION BY unit_kind, company, code) AS first_batch
    FROM org_unit
    WHERE unit_kind IN ('company', 'location')
    QUALIFY row_number() OVER (
        PARTITION BY unit_kind, company, code
        ORDER BY batch_no DESC, row_version DESC NULLS LAST, store_no, location_code) = 1
)
SELECT unit_kind,
       row_number() OVER (
           PARTITION BY unit_kind
           ORDER BY first_batch, left(md5(concat_ws('|', company, code)), 3), company, code
       ) AS unit_key,
       company, coalesce(code, '') AS location_code, unit_name, closed, use_as_in_transit,
       use_adcs, is_warehouse, batch_no, row_version, modified_at
FROM latest
