-- The fully loaded till lines by store and hour.
SELECT company, store_no,
       if(strftime(moment, '%H:%M:%S') = sale_time, date_trunc('hour', moment), NULL) AS hour_start,
       count(*) AS line_count,
       -sum(coalesce(quantity, 0))::DECIMAL(28, 4) AS qty_sold,
       -sum(coalesce(net_amount, 0))::DECIMAL(28, 4) AS net_sales
FROM (SELECT *, day + try_cast(sale_time AS TIME) AS moment FROM dated_till_lines)
GROUP BY ALL
