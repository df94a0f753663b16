-- Each variant from the last batch that changed it, and every row that lacks part of its key.
WITH final AS (
    SELECT * FROM variant_merge_steps
    WHERE outcome <> 'unchanged'
    QUALIFY keyless OR batch_no = max(batch_no) OVER (PARTITION BY company, item_no, variant_code)
)
SELECT row_number() OVER (
           ORDER BY first_batch,
               left(md5(concat_ws('|', company, item_no, variant_code,
                                  if(keyless, row_version, NULL))), 3),
               company NULLS FIRST, item_no NULLS FIRST, variant_code NULLS FIRST,
               row_version NULLS FIRST
       ) AS variant_key,
       * EXCLUDE (keyless, first_batch, outcome)
FROM final
