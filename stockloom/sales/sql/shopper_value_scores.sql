-- Loyalty shoppers, scored by the share of their company's shoppers who do strictly worse.
WITH shoppers AS (
    SELECT company, customer_no, min(day) AS first_date, max(day) AS last_date,
           (DATE '2024-06-12' - max(day))::INT AS recency_days,
           count(DISTINCT (store_no, terminal_no, transaction_no)) AS receipts,
           coalesce(-sum(net_amount), 0)::DECIMAL(28, 4) AS net_spend
    FROM dated_till_lines
    WHERE customer_no != '' AND day BETWEEN '1900-01-01' AND '2024-06-12'
    GROUP BY company, customer_no
)
SELECT *,
       (1 + 5 * (rank() OVER (peers ORDER BY last_date) - 1) // count(*) OVER peers)::INT
           AS recency_score,
       (1 + 5 * (rank() OVER (peers ORDER BY receipts) - 1) // count(*) OVER peers)::INT
           AS frequency_score,
       (1 + 5 * (rank() OVER (peers ORDER BY net_spend) - 1) // count(*) OVER peers)::INT
           AS spend_score
FROM shoppers
WINDOW peers AS (PARTITION BY company)
