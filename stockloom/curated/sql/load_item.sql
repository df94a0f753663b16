-- Each item as last delivered. Keys run by first batch, hash bucket and natural key.
WITH latest AS (
    SELECT *, min(batch_no) OVER (PARTITION BY company, item_no) AS first_batch
    FROM item_card
    QUALIFY row_number() OVER (
        PARTITION BY company, item_no ORDER BY batch_no DESC, row_version DESC) = 1
)
SELECT row_number() OVER (
           ORDER BY first_batch, left(md5(company || '|' || item_no), 3), company, item_no
       ) AS item_key,
       * EXCLUDE (first_batch)
FROM latest
