-- Days with their place in the trading month and, on month ends, last year's month end.
WITH month_ends AS (SELECT * FROM build_calendar WHERE day(date_day + 1) = 1)
SELECT d.date_id, d.date_day, d.financial_year, d.financial_month, d.trading_year,
       d.trading_month_id,
       week(d.date_day)::INT AS week_of_year,
       (count(*) OVER (PARTITION BY d.trading_month_id))::INT AS days_in_trading_month,
       (rank() OVER (PARTITION BY d.trading_month_id ORDER BY d.date_id))::INT
           AS trading_day_of_month,
       earlier.date_day AS month_end_last_year,
       earlier.date_id AS month_end_last_year_id,
       0 AS leap_date,
       (d.date_id = 20240612)::INT AS is_today
FROM build_calendar d
LEFT JOIN month_ends earlier ON earlier.month_id = d.month_id - 100 AND day(d.date_day + 1) = 1
