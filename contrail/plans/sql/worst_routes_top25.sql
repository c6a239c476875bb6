-- The 25 filtered routes with the highest mean arrival delay.
SELECT CAST(row_number() OVER (ORDER BY avg_arr_delay_min DESC, total_flights DESC, route) AS INTEGER) AS position,
       route, origin_airport, dest_airport, total_flights, avg_arr_delay_min, on_time_pct, cancellation_pct
FROM ({{route_filter}}) WHERE avg_arr_delay_min IS NOT NULL
ORDER BY position LIMIT 25
