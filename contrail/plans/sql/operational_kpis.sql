-- Per-carrier scorecard over facts that match a carrier.
WITH f AS ({{fact_flights}}), a AS ({{dim_airline}})
SELECT a.carrier_code, a.carrier_name, a.carrier_type,
       count(*) AS total_flights,
       count(*) FILTER (WHERE is_cancelled) AS cancelled_flights,
       count(*) FILTER (WHERE is_diverted) AS diverted_flights,
       round(100.0 * (count(*) - count(*) FILTER (WHERE is_cancelled)) / count(*), 2) AS completion_factor_pct,
       round(100.0 * count(*) FILTER (WHERE is_on_time) / nullif(count(*) FILTER (WHERE NOT is_cancelled), 0), 2) AS on_time_pct,
       round(avg(dep_delay_min) FILTER (WHERE NOT is_cancelled), 2) AS avg_dep_delay_min,
       round(avg(arr_delay_min) FILTER (WHERE NOT is_cancelled), 2) AS avg_arr_delay_min,
       CAST(sum(carrier_delay_min + weather_delay_min + nas_delay_min + security_delay_min + late_aircraft_delay_min) AS BIGINT) AS total_delay_minutes
FROM f JOIN a ON f.airline_key = a.airline_key
GROUP BY 1, 2, 3
