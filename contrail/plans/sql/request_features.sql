-- Model features for accepted requests from the serving lookups, with defaults.
WITH ok AS (SELECT r.* FROM flight_requests r JOIN ({{validate_requests}}) v USING (request_id) WHERE v.accepted),
rl AS ({{route_lookup}}), cl AS ({{carrier_lookup}}), gl AS ({{congestion_lookup}}),
b AS (SELECT request_id, upper(carrier_code) AS carrier_code, upper(origin) AS origin, upper(dest) AS dest,
             CAST(strptime(flight_date, '%Y-%m-%d') AS DATE) AS flight_date, dep_hour FROM ok)
SELECT b.request_id, b.carrier_code, b.origin, b.dest, b.flight_date, b.dep_hour,
       coalesce(rl.route_delay_rate_30d, 0.0) AS route_delay_rate_30d, cl.carrier_delay_rate_30d,
       CAST(coalesce(gl.scheduled_departures_hour, 5) AS INTEGER) AS scheduled_departures_hour,
       coalesce(rl.distance_miles, 800.0) AS distance_miles, CAST(coalesce(rl.route_flights_30d, 0) AS BIGINT) AS route_flights_30d,
       dayofweek(b.flight_date) AS day_of_week,
       CASE WHEN coalesce(rl.distance_miles, 800.0) < 500 THEN 'short' WHEN coalesce(rl.distance_miles, 800.0) < 1500 THEN 'medium' ELSE 'long' END AS distance_bucket,
       cl.carrier_type, dayofweek(b.flight_date) IN (0, 6) AS is_weekend
FROM b LEFT JOIN rl ON rl.origin_airport = b.origin AND rl.dest_airport = b.dest
LEFT JOIN cl ON cl.carrier_code = b.carrier_code
LEFT JOIN gl ON gl.origin_airport = b.origin AND gl.dep_hour = b.dep_hour
