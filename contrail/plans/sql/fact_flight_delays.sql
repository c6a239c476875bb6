-- One row per delayed, non-cancelled flight and cause with positive minutes.
WITH f AS ({{fact_flights}}), d AS (SELECT * FROM f WHERE is_delayed AND NOT is_cancelled)
SELECT * FROM (
  SELECT flight_id, date_key, airline_key, origin_airport_key, dest_airport_key, 'Carrier' AS delay_cause, carrier_delay_min AS delay_minutes FROM d
  UNION ALL SELECT flight_id, date_key, airline_key, origin_airport_key, dest_airport_key, 'Weather', weather_delay_min FROM d
  UNION ALL SELECT flight_id, date_key, airline_key, origin_airport_key, dest_airport_key, 'NAS', nas_delay_min FROM d
  UNION ALL SELECT flight_id, date_key, airline_key, origin_airport_key, dest_airport_key, 'Security', security_delay_min FROM d
  UNION ALL SELECT flight_id, date_key, airline_key, origin_airport_key, dest_airport_key, 'Late Aircraft', late_aircraft_delay_min FROM d
) WHERE delay_minutes > 0
