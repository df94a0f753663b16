-- What each batch does with each variant row that stands for its key, or has no whole key.
WITH standing AS (
    SELECT *, company || item_no || variant_code IS NULL AS keyless,
           (coalesce(colour, ''), coalesce(size_code, ''), coalesce(barcode, ''),
            coalesce(web_description, ''), coalesce(row_version, 0),
            coalesce(modified_at, TIMESTAMP '1900-01-01')) AS watched
    FROM item_variant
    QUALIFY keyless OR row_number() OVER (
        PARTITION BY company, item_no, variant_code, batch_no
        ORDER BY row_version DESC NULLS LAST) = 1
)
SELECT * EXCLUDE (watched),
       if(keyless, batch_no, min(batch_no) OVER history) AS first_batch,
       CASE WHEN batch_no = first_batch THEN 'inserted'
            WHEN watched = lag(watched) OVER history THEN 'unchanged'
            ELSE 'updated' END AS outcome
FROM standing
WINDOW history AS (PARTITION BY company, item_no, variant_code ORDER BY batch_no)
