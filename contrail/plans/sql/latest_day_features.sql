-- Feature rows on the latest flight day.
WITH ff AS ({{flight_features}})
SELECT flight_id, flight_date, carrier_code, origin_airport, dest_airport, dep_hour, day_of_week, is_weekend,
       distance_miles, distance_bucket, carrier_type, scheduled_departures_hour, route_delay_rate_30d,
       route_flights_30d, carrier_delay_rate_30d
FROM ff WHERE flight_date = (SELECT max(flight_date) FROM ff)
