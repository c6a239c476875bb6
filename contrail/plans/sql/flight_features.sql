-- Every departed flight with what was known before its day, recounted for each flight from the flights themselves.
WITH departed AS (
  SELECT fact.flight_id, fact.flight_date, fact.carrier_code, fact.origin_airport, fact.dest_airport, fact.distance_miles,
    fact.dep_delay_min >= 15 AS is_delayed_dep, CAST(hour(fact.scheduled_departure_ts) AS INTEGER) AS dep_hour,
    calendar.day_of_week, calendar.month, calendar.is_weekend, carrier.carrier_type
  FROM ({{fact_flights}}) fact
  JOIN ({{dim_date}}) calendar ON calendar.date_key = fact.date_key
  JOIN ({{dim_airline}}) carrier ON carrier.airline_key = fact.airline_key
  WHERE fact.dep_delay_min IS NOT NULL AND NOT fact.is_cancelled
),
recounted AS (
  SELECT departed.*,
    (SELECT {'flights': count(*), 'delayed': count(*) FILTER (WHERE e.is_delayed_dep)} FROM departed e
     WHERE e.origin_airport = departed.origin_airport AND e.dest_airport = departed.dest_airport
       AND departed.flight_date - e.flight_date BETWEEN 1 AND 30) AS route,
    (SELECT {'flights': count(*), 'delayed': count(*) FILTER (WHERE e.is_delayed_dep)} FROM departed e
     WHERE e.carrier_code = departed.carrier_code AND departed.flight_date - e.flight_date BETWEEN 1 AND 30) AS carrier
  FROM departed
)
SELECT flight_id, flight_date, carrier_code, origin_airport, dest_airport, is_delayed_dep, dep_hour, day_of_week, month, is_weekend,
  distance_miles, if(distance_miles < 500, 'short', if(distance_miles < 1500, 'medium', 'long')) AS distance_bucket, carrier_type,
  scheduled_departures_hour,
  coalesce(route.delayed / nullif(route.flights, 0), 0) AS route_delay_rate_30d,
  coalesce(route.flights, 0) AS route_flights_30d,
  coalesce(carrier.delayed / nullif(carrier.flights, 0), 0) AS carrier_delay_rate_30d
FROM recounted LEFT JOIN ({{origin_hour_departures}}) USING (origin_airport, flight_date, dep_hour)
