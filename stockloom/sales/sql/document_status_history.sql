-- Runs of one status: within a run, the two rankings below differ by a constant.
WITH versions AS (
    SELECT *,
           rank() OVER (PARTITION BY company, document_type, document_no ORDER BY row_version)
           - rank() OVER (
               PARTITION BY company, document_type, document_no, status ORDER BY row_version) AS run
    FROM load_sales_header
), periods AS (
    SELECT company, document_type, document_no, status, min(row_version) AS first_version,
           count(*) AS versions, first(modified_at ORDER BY row_version) AS valid_from
    FROM versions
    GROUP BY company, document_type, document_no, status, run
)
SELECT company, document_type, document_no, (row_number() OVER in_order)::INT AS period_no,
       status, first_version, versions, valid_from,
       lead(valid_from) OVER in_order AS valid_to,
       lead(first_version) OVER in_order IS NULL AS is_current
FROM periods
WINDOW in_order AS (PARTITION BY company, document_type, document_no ORDER BY first_version)
