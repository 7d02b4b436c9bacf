SELECT date, CAST(strftime(date, '%Y%m%d') AS INTEGER) AS date_id,
       CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       CAST(day(date) AS INTEGER) AS day, CAST(isodow(date) AS INTEGER) AS day_of_week,
       strftime(date, '%A') AS day_name, strftime(date, '%B') AS month_name
FROM dim_date ORDER BY date
