-- The civil, financial and trading periods of each day, with a financial year from March.
SELECT date_id, date_day, day_of_week_id,
       strftime(date_day, '%a') AS day_name,
       (day_name IN ('Sat', 'Sun'))::INT AS is_weekend,
       day(date_day)::INT AS day_of_month,
       (rank() OVER (PARTITION BY year(date_day), quarter(date_day) ORDER BY date_day))::INT
           AS day_of_quarter,
       dayofyear(date_day)::INT AS day_of_year,
       (rank() OVER (PARTITION BY month_id, day_of_week_id ORDER BY date_day))::INT
           AS week_of_month,
       month_id,
       (month(date_day) - 3 * (quarter(date_day) - 1))::INT AS month_of_quarter,
       strftime(date_day, '%b %Y') AS month_label,
       concat(year(date_day), quarter(date_day))::INT AS quarter_id,
       format('Q{} {}', quarter(date_day), year(date_day)) AS quarter_label,
       year(date_day)::INT AS civil_year,
       ((date_day - make_date(financial_year - 1, 3, 1)) // 7 + 1)::INT AS financial_week,
       financial_year * 100 + financial_month AS financial_month_id,
       (financial_month + 2) // 3 AS financial_quarter,
       format('FY{} Q{}', financial_year, financial_quarter) AS financial_quarter_label,
       financial_year,
       yearweek(date_day)::INT AS trading_week_id,
       strftime(date_day, '%G-W%V') AS trading_week_label,
       trading_month_id,
       (date_day - INTERVAL 52 WEEK)::DATE AS same_weekday_last_year
FROM build_calendar
