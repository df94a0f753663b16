-- Every day of the years that the staged ledger spans, with a financial year from March.
WITH span AS (
    SELECT min(year(day)) AS first_year, max(year(day)) AS last_year
    FROM item_ledger JOIN valid_dates ON date_text = posting_date
    WHERE year(day) >= 1900
), days AS (
    SELECT unnest(generate_series(
        make_date(first_year, 1, 1), make_date(last_year, 12, 31), INTERVAL 1 DAY))::DATE AS day
    FROM span
)
SELECT strftime(day, '%Y%m%d')::BIGINT AS date_id,
       day AS date_day,
       isodow(day)::INT AS day_of_week_id,
       day - (day_of_week_id - 1) AS week_start,
       strftime(day, '%Y%m')::INT AS month_id,
       (year(day) + if(month(day) >= 3, 1, 0))::INT AS financial_year,
       ((month(day) + 9) % 12 + 1)::INT AS financial_month,
       isoyear(day)::INT AS trading_year,
       strftime(week_start + 3, '%Y%m')::INT AS trading_month_id
FROM days
