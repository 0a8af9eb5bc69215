SELECT DATE '2016-01-01' + CAST(range AS INTEGER) AS date_id, date_id AS date_day,
       year(date_id) AS year, quarter(date_id) AS quarter, month(date_id) AS month_num,
       rpad(monthname(date_id), 9, ' ') AS month_name, strftime(date_id, '%b') AS month_abbr,
       week(date_id) AS week_of_year, isodow(date_id) AS day_of_week, rpad(dayname(date_id), 9, ' ') AS day_name,
       day(date_id) AS day_of_month, dayofyear(date_id) AS day_of_year, isodow(date_id) >= 6 AS is_weekend,
       strftime(date_id, '%Y-%m') AS year_month, year(date_id) || '-Q' || quarter(date_id) AS year_quarter
FROM range(1461)
