-- Till lines totalled by their first fault.
SELECT company, date_trunc('month', day)::DATE AS sale_month,
       CASE WHEN day IS NULL THEN 'bad_date'
            WHEN coalesce(item_no, '') = '' THEN 'no_item'
            WHEN quantity + net_amount IS NULL THEN 'no_amount'
            ELSE 'accepted' END AS outcome,
       count(*) AS line_count,
       sum(coalesce(net_amount, 0))::DECIMAL(28, 4) AS net_amount
FROM dated_till_lines
GROUP BY ALL
