SELECT CAST(strftime(date, '%Y%m%d') AS INTEGER) AS date_key, date AS full_date,
       CAST(year(date) AS SMALLINT) AS year, CAST(month(date) AS SMALLINT) AS month,
       CAST(day(date) AS SMALLINT) AS day, CAST(isodow(date) AS SMALLINT) AS day_of_week,
       CAST(weekofyear(date) AS SMALLINT) AS week_of_year,
       strftime(date, '%B') AS month_name, strftime(date, '%A') AS day_name,
       isodow(date) >= 6 AS is_weekend
FROM dim_date
