-- Fact rows whose foreign keys have no parent dimension row.
WITH f AS ({{fact_flights}}), d AS ({{dim_date}}), ap AS ({{dim_airport}}), al AS ({{dim_airline}})
SELECT flight_id, 'date_key' AS key_column, CAST(date_key AS VARCHAR) AS key_value FROM f
  WHERE date_key IS NOT NULL AND date_key NOT IN (SELECT date_key FROM d)
UNION ALL SELECT flight_id, 'origin_airport_key', origin_airport_key FROM f
  WHERE origin_airport_key IS NOT NULL AND origin_airport_key NOT IN (SELECT airport_key FROM ap)
UNION ALL SELECT flight_id, 'dest_airport_key', dest_airport_key FROM f
  WHERE dest_airport_key IS NOT NULL AND dest_airport_key NOT IN (SELECT airport_key FROM ap)
UNION ALL SELECT flight_id, 'airline_key', airline_key FROM f
  WHERE airline_key IS NOT NULL AND airline_key NOT IN (SELECT airline_key FROM al)
