-- The whole ledger balanced afresh after each batch, and compared with the batch before.
WITH batches AS (
    SELECT batch_no AS upto, lead(batch_no) OVER (ORDER BY batch_no) AS next_batch
    FROM item_ledger
    GROUP BY batch_no
), states AS (
    SELECT * FROM item_ledger JOIN batches ON batch_no <= upto
    QUALIFY row_number() OVER (
        PARTITION BY upto, company, entry_no ORDER BY batch_no DESC, row_version DESC) = 1
)
SELECT moment AS batch_no, company, location_code, item_no, variant_code,
       coalesce(sum(quantity) FILTER (moment = next_batch), 0)::DECIMAL(28, 4) AS qty_before,
       coalesce(sum(quantity) FILTER (moment = upto), 0)::DECIMAL(28, 4) AS qty_after
FROM (SELECT *, unnest([upto, next_batch]) AS moment FROM states)
WHERE moment IS NOT NULL
GROUP BY ALL
HAVING qty_before <> qty_after
