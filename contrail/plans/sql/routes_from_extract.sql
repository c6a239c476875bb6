-- Published routes with the places at both ends.
WITH places AS ({{dim_airport}})
SELECT r.origin_airport, r.dest_airport, o.city AS origin_city, o.region AS origin_region, d.city AS dest_city, d.region AS dest_region,
       r.total_flights, r.on_time_pct, r.avg_arr_delay_min, 'extract' AS source
FROM ({{route_performance}}) r
LEFT JOIN places o ON o.airport_code = r.origin_airport
LEFT JOIN places d ON d.airport_code = r.dest_airport
