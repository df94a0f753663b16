-- The outcome of each key in each batch, counted beside the rows staged.
WITH staged(job_name, batch_no) AS (
    SELECT 'load_item_ledger', batch_no FROM item_ledger
    UNION ALL SELECT 'load_purchase_line', batch_no FROM doc_line WHERE doc_family = 'purchase'
    UNION ALL SELECT 'load_item_variant', batch_no FROM item_variant
    UNION ALL SELECT 'load_sales_header', batch_no FROM doc_header WHERE doc_family = 'sales'
), outcomes(job_name, batch_no, outcome) AS (
    SELECT 'load_item_ledger', batch_no,
           if(batch_no = min(batch_no) OVER (PARTITION BY company, entry_no), 'inserted', 'updated')
    FROM item_ledger
    GROUP BY company, entry_no, batch_no
    UNION ALL
    SELECT 'load_purchase_line', batch_no,
           CASE max(row_version) > max(max(row_version)) OVER (
                    PARTITION BY company, document_type, document_no, line_no ORDER BY batch_no
                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               WHEN true THEN 'updated' WHEN false THEN 'unchanged' ELSE 'inserted' END
    FROM doc_line
    WHERE doc_family = 'purchase'
    GROUP BY company, document_type, document_no, line_no, batch_no
    UNION ALL
    SELECT 'load_item_variant', batch_no, outcome FROM variant_merge_steps
    UNION ALL
    SELECT 'load_sales_header', batch_no,
           if(batch_no = min(batch_no) OVER (
               PARTITION BY company, document_type, document_no, row_version),
              'inserted', 'updated')
    FROM doc_header
    WHERE doc_family = 'sales'
    GROUP BY company, document_type, document_no, row_version, batch_no
), counted AS (
    SELECT job_name, batch_no, count(*) AS standing,
           count(*) FILTER (outcome = 'inserted') AS inserted,
           count(*) FILTER (outcome = 'updated') AS updated,
           count(*) FILTER (outcome = 'unchanged') AS unchanged
    FROM outcomes
    GROUP BY ALL
)
SELECT job_name, batch_no, staged, staged - standing AS superseded, inserted, updated, unchanged,
       (sum(inserted) OVER (PARTITION BY job_name ORDER BY batch_no))::BIGINT AS rows_after
FROM (SELECT job_name, batch_no, count(*) AS staged FROM staged GROUP BY ALL)
JOIN counted USING (job_name, batch_no)
