-- One calendar row per day between the first and last staged flight date.
WITH f AS ({{stage_flights}}),
days AS (
  SELECT CAST(unnest(generate_series(min(flight_date), max(flight_date), INTERVAL 1 DAY)) AS DATE) AS d
  FROM f HAVING min(flight_date) IS NOT NULL
)
SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, d AS date_day, year(d) AS year,
       quarter(d) AS quarter, month(d) AS month, strftime(d, '%B') AS month_name,
       day(d) AS day_of_month, dayofweek(d) AS day_of_week, strftime(d, '%A') AS day_name,
       dayofweek(d) IN (0, 6) AS is_weekend, weekofyear(d) AS week_of_year
FROM days
