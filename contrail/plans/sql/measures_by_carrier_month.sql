-- Sixteen flight measures per carrier and calendar month.
WITH g AS (
  SELECT carrier_code, CAST(date_trunc('month', flight_date) AS DATE) AS month_start,
         count(*) AS total_flights, count(*) FILTER (WHERE is_cancelled) AS cancelled_flights,
         count(*) FILTER (WHERE is_on_time) AS on_time_flights, count(*) FILTER (WHERE is_delayed) AS delayed_flights,
         avg(arr_delay_min) FILTER (WHERE NOT is_cancelled) AS avg_arr_delay_min,
         avg(dep_delay_min) FILTER (WHERE NOT is_cancelled) AS avg_dep_delay_min,
         CAST(sum(carrier_delay_min) AS BIGINT) AS carrier_delay_minutes,
         CAST(sum(weather_delay_min) AS BIGINT) AS weather_delay_minutes,
         CAST(sum(nas_delay_min) AS BIGINT) AS nas_delay_minutes,
         CAST(sum(security_delay_min) AS BIGINT) AS security_delay_minutes,
         CAST(sum(late_aircraft_delay_min) AS BIGINT) AS late_aircraft_delay_minutes
  FROM ({{fact_flights}}) GROUP BY 1, 2
)
SELECT carrier_code, month_start, total_flights, cancelled_flights, total_flights - cancelled_flights AS completed_flights,
       on_time_flights, delayed_flights,
       cancelled_flights / total_flights AS cancellation_ratio,
       (total_flights - cancelled_flights) / total_flights AS completion_ratio,
       on_time_flights / nullif(total_flights - cancelled_flights, 0) AS on_time_ratio,
       avg_arr_delay_min, avg_dep_delay_min, carrier_delay_minutes, weather_delay_minutes, nas_delay_minutes,
       security_delay_minutes, late_aircraft_delay_minutes,
       carrier_delay_minutes + weather_delay_minutes + nas_delay_minutes + security_delay_minutes + late_aircraft_delay_minutes AS total_delay_minutes
FROM g
