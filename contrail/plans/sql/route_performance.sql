-- Per directed route with at least 20 flights.
WITH f AS ({{fact_flights}})
SELECT origin_airport, dest_airport, origin_airport || '-' || dest_airport AS route,
       count(*) AS total_flights, count(*) FILTER (WHERE is_cancelled) AS cancelled_flights,
       round(100.0 * count(*) FILTER (WHERE is_cancelled) / count(*), 2) AS cancellation_pct,
       round(avg(dep_delay_min) FILTER (WHERE NOT is_cancelled), 2) AS avg_dep_delay_min,
       round(avg(arr_delay_min) FILTER (WHERE NOT is_cancelled), 2) AS avg_arr_delay_min,
       round(100.0 * count(*) FILTER (WHERE is_on_time) / nullif(count(*) FILTER (WHERE NOT is_cancelled), 0), 2) AS on_time_pct,
       round(avg(distance_miles), 1) AS avg_distance_miles
FROM f GROUP BY 1, 2 HAVING count(*) >= 20
