-- The 500 busiest filtered routes with a cancellation band.
SELECT route, total_flights, avg_arr_delay_min, cancellation_pct,
       CASE WHEN cancellation_pct < 1 THEN 1 WHEN cancellation_pct < 2 THEN 2
            WHEN cancellation_pct < 4 THEN 3 ELSE 4 END AS cancellation_band
FROM ({{route_filter}}) ORDER BY total_flights DESC, route LIMIT 500
