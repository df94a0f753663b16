-- The slope of log units on log price, both measured from their item's mean.
WITH weeks AS (
    SELECT division, company, item_no,
           ln(-sum(quantity)::DOUBLE) AS log_units,
           ln(sum(price::DOUBLE * quantity) / sum(quantity)) AS log_price
    FROM dated_till_lines JOIN load_item USING (company, item_no)
    WHERE day IS NOT NULL AND quantity < 0 AND price > 0
    GROUP BY division, company, item_no, date_trunc('week', day)
), centred AS (
    SELECT *, log_price - avg(log_price) OVER item AS x, log_units - avg(log_units) OVER item AS y
    FROM weeks
    WINDOW item AS (PARTITION BY company, item_no)
)
SELECT division, count(DISTINCT (company, item_no)) AS item_count, count(*) AS observations,
       if(sum(x * x) >= 0.000001, sum(x * y) / sum(x * x), NULL) AS elasticity
FROM centred
GROUP BY division
