SELECT
    CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key,
    CAST(d AS DATE) AS actual_date,
    year(d) AS year,
    quarter(d) AS quarter,
    month(d) AS month,
    monthname(d) AS month_name,
    day(d) AS day,
    dayofweek(d) + 1 AS day_of_week_num,
    strftime(d, '%a') AS day_of_week_name,
    weekofyear(d) AS week_of_year,
    CAST(isodow(d) >= 6 AS INTEGER) AS is_weekend
FROM (SELECT unnest(generate_series(min(service_from_date), max(service_from_date), INTERVAL 1 DAY)) AS d FROM claims)
