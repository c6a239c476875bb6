-- Per route: rate and volume on its latest day, median distance to one decimal.
SELECT origin_airport, dest_airport, arg_max(route_delay_rate_30d, flight_date) AS route_delay_rate_30d,
       arg_max(route_flights_30d, flight_date) AS route_flights_30d, round(median(distance_miles), 1) AS distance_miles
FROM ({{flight_features}}) GROUP BY 1, 2
