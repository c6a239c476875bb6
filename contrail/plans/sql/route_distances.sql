-- Great-circle miles per staged route and the smallest reported distance.
WITH f AS ({{stage_flights}}), a AS ({{stage_airports}}),
r AS (SELECT origin_airport, dest_airport, min(distance_miles) AS reported_miles FROM f GROUP BY 1, 2)
SELECT r.origin_airport, r.dest_airport,
       round(2 * 3958.8 * asin(sqrt(pow(sin(radians(d.latitude - o.latitude) / 2), 2)
             + cos(radians(o.latitude)) * cos(radians(d.latitude)) * pow(sin(radians(d.longitude - o.longitude) / 2), 2))), 1) AS gc_miles,
       r.reported_miles
FROM r LEFT JOIN a o ON r.origin_airport = o.airport_code LEFT JOIN a d ON r.dest_airport = d.airport_code
