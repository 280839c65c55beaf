-- The reporting calendar: one row per day of 2016-2020.
SELECT date_key, full_date, year, quarter, month,
       rpad(strftime(full_date, '%B'), 9, ' ') AS month_name,
       CAST(weekofyear(full_date) AS INTEGER) AS week_of_year,
       day_of_week,
       rpad(strftime(full_date, '%A'), 9, ' ') AS day_name,
       day_of_week IN (0, 6) AS is_weekend,
       year_quarter, year_month
FROM dim_date
