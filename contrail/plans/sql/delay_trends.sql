-- Per flight day: volumes, delayed share, mean arrival delay, four cause totals.
WITH f AS ({{fact_flights}}), dd AS ({{dim_date}})
SELECT dd.date_day, dd.year, dd.month, dd.month_name, dd.day_name, dd.is_weekend,
       count(*) AS total_flights, count(*) FILTER (WHERE is_delayed) AS delayed_flights,
       count(*) FILTER (WHERE is_cancelled) AS cancelled_flights,
       round(100.0 * count(*) FILTER (WHERE is_delayed) / count(*), 2) AS delayed_pct,
       round(avg(arr_delay_min) FILTER (WHERE NOT is_cancelled), 2) AS avg_arr_delay_min,
       CAST(sum(weather_delay_min) AS BIGINT) AS total_weather_delay_min,
       CAST(sum(carrier_delay_min) AS BIGINT) AS total_carrier_delay_min,
       CAST(sum(nas_delay_min) AS BIGINT) AS total_nas_delay_min,
       CAST(sum(late_aircraft_delay_min) AS BIGINT) AS total_late_aircraft_delay_min
FROM f JOIN dd ON f.date_key = dd.date_key
GROUP BY 1, 2, 3, 4, 5, 6
