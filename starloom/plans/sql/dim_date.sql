-- Calendar 2010-01-01 .. 2014-12-31; week_of_month holds the Sunday-based week of the year.
SELECT CAST(d AS DATE) AS full_date_alternate_key,
       CAST(year(d) AS INTEGER) AS date_year, CAST(month(d) AS INTEGER) AS date_month,
       CAST(quarter(d) AS INTEGER) AS date_quarter, CAST(dayofweek(d) + 1 AS INTEGER) AS day_of_week,
       CAST((dayofyear(d) + dayofweek(date_trunc('year', d)) - 1) // 7 + 1 AS INTEGER) AS week_of_month,
       dayname(d) AS day_name
FROM generate_series(TIMESTAMP '2010-01-01', TIMESTAMP '2014-12-31', INTERVAL 1 DAY) t(d)
