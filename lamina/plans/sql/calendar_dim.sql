WITH y AS (SELECT year(min(TRY_CAST(dt AS DATE))) AS y FROM trips),
d AS (SELECT CAST(x AS DATE) AS day FROM y, range(make_date(y.y, 1, 1), make_date(y.y + 3, 1, 1), INTERVAL 1 DAY) r(x))
SELECT day, CAST(strftime(day, '%Y%m%d') AS INTEGER) AS day_id, year(day) AS year, quarter(day) AS quarter,
       month(day) AS month, day(day) AS day_of_month, weekofyear(day) AS iso_week, isoyear(day) AS iso_week_year,
       dayofweek(day) + 1 AS day_of_week, dayofweek(day) IN (0, 6) AS is_weekend
FROM d
