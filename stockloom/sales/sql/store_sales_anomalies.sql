-- Days more than six median deviations from the median of the eight same weekdays before.
WITH traded AS (
    SELECT company, store_no, day, -sum(net_amount) AS amount
    FROM dated_till_lines
    WHERE day BETWEEN DATE '1900-01-01' AND DATE '2024-06-12'
    GROUP BY ALL
), days AS (
    SELECT company, store_no, day, coalesce(amount, 0)::DECIMAL(30, 6) AS amount
    FROM (SELECT company, store_no,
                 unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
          FROM traded GROUP BY company, store_no)
    LEFT JOIN traded USING (company, store_no, day)
), histories AS (
    SELECT d.*, h.amount AS past,
           median(h.amount) OVER (PARTITION BY d.company, d.store_no, d.day) AS middle
    FROM days d
    JOIN days h ON h.company = d.company AND h.store_no = d.store_no
        AND isodow(h.day) = isodow(d.day) AND d.day - h.day BETWEEN 7 AND 56
), scored AS (
    SELECT company, store_no, day, amount, middle, median(abs(past - middle)) AS deviation
    FROM histories
    GROUP BY ALL
    HAVING count(*) = 8
)
SELECT company, store_no, day AS sales_date, amount::DECIMAL(28, 4) AS net_sales,
       middle::DOUBLE AS expected, deviation::DOUBLE AS spread,
       if(amount > middle, 'high', 'low') AS direction
FROM scored
WHERE deviation > 0 AND abs(amount - middle) > 6 * deviation
