-- Data assertions on staged, star and feature tables: failing-row counts per assertion.
WITH sf AS ({{stage_flights}}), ff AS ({{fact_flights}}), fe AS ({{flight_features}}), sa AS ({{stage_airports}}),
da AS ({{dim_airport}}), sc AS ({{stage_carriers}}), dl AS ({{dim_airline}}), dd AS ({{dim_date}}),
ds AS ({{daily_ops_summary}}), sw AS ({{stage_weather}}), fd AS ({{fact_flight_delays}}),
r AS (
  SELECT 'stage_flights' AS model, 'flight_id' AS column_name, 'unique' AS test, (SELECT count(*) FROM (SELECT flight_id FROM sf WHERE flight_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS failures
  UNION ALL SELECT 'fact_flights', 'flight_id', 'unique', (SELECT count(*) FROM (SELECT flight_id FROM ff WHERE flight_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'flight_features', 'flight_id', 'unique', (SELECT count(*) FROM (SELECT flight_id FROM fe WHERE flight_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'stage_airports', 'airport_code', 'unique', (SELECT count(*) FROM (SELECT airport_code FROM sa WHERE airport_code IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'dim_airport', 'airport_code', 'unique', (SELECT count(*) FROM (SELECT airport_code FROM da WHERE airport_code IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'stage_carriers', 'carrier_code', 'unique', (SELECT count(*) FROM (SELECT carrier_code FROM sc WHERE carrier_code IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'dim_airline', 'carrier_code', 'unique', (SELECT count(*) FROM (SELECT carrier_code FROM dl WHERE carrier_code IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'dim_airport', 'airport_key', 'unique', (SELECT count(*) FROM (SELECT airport_key FROM da WHERE airport_key IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'dim_airline', 'airline_key', 'unique', (SELECT count(*) FROM (SELECT airline_key FROM dl WHERE airline_key IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'dim_date', 'date_key', 'unique', (SELECT count(*) FROM (SELECT date_key FROM dd WHERE date_key IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'daily_ops_summary', 'flight_date', 'unique', (SELECT count(*) FROM (SELECT flight_date FROM ds WHERE flight_date IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'stage_flights', 'flight_id', 'not_null', (SELECT count(*) FROM sf WHERE flight_id IS NULL)
  UNION ALL SELECT 'stage_flights', 'origin_airport', 'not_null', (SELECT count(*) FROM sf WHERE origin_airport IS NULL)
  UNION ALL SELECT 'stage_flights', 'dest_airport', 'not_null', (SELECT count(*) FROM sf WHERE dest_airport IS NULL)
  UNION ALL SELECT 'fact_flights', 'flight_id', 'not_null', (SELECT count(*) FROM ff WHERE flight_id IS NULL)
  UNION ALL SELECT 'fact_flights', 'date_key', 'not_null', (SELECT count(*) FROM ff WHERE date_key IS NULL)
  UNION ALL SELECT 'flight_features', 'flight_id', 'not_null', (SELECT count(*) FROM fe WHERE flight_id IS NULL)
  UNION ALL SELECT 'flight_features', 'is_delayed_dep', 'not_null', (SELECT count(*) FROM fe WHERE is_delayed_dep IS NULL)
  UNION ALL SELECT 'flight_features', 'dep_hour', 'not_null', (SELECT count(*) FROM fe WHERE dep_hour IS NULL)
  UNION ALL SELECT 'flight_features', 'day_of_week', 'not_null', (SELECT count(*) FROM fe WHERE day_of_week IS NULL)
  UNION ALL SELECT 'flight_features', 'month', 'not_null', (SELECT count(*) FROM fe WHERE month IS NULL)
  UNION ALL SELECT 'flight_features', 'distance_miles', 'not_null', (SELECT count(*) FROM fe WHERE distance_miles IS NULL)
  UNION ALL SELECT 'flight_features', 'scheduled_departures_hour', 'not_null', (SELECT count(*) FROM fe WHERE scheduled_departures_hour IS NULL)
  UNION ALL SELECT 'stage_airports', 'airport_code', 'not_null', (SELECT count(*) FROM sa WHERE airport_code IS NULL)
  UNION ALL SELECT 'dim_airport', 'airport_code', 'not_null', (SELECT count(*) FROM da WHERE airport_code IS NULL)
  UNION ALL SELECT 'dim_airport', 'airport_key', 'not_null', (SELECT count(*) FROM da WHERE airport_key IS NULL)
  UNION ALL SELECT 'stage_carriers', 'carrier_code', 'not_null', (SELECT count(*) FROM sc WHERE carrier_code IS NULL)
  UNION ALL SELECT 'dim_airline', 'carrier_code', 'not_null', (SELECT count(*) FROM dl WHERE carrier_code IS NULL)
  UNION ALL SELECT 'dim_airline', 'airline_key', 'not_null', (SELECT count(*) FROM dl WHERE airline_key IS NULL)
  UNION ALL SELECT 'dim_date', 'date_key', 'not_null', (SELECT count(*) FROM dd WHERE date_key IS NULL)
  UNION ALL SELECT 'daily_ops_summary', 'flight_date', 'not_null', (SELECT count(*) FROM ds WHERE flight_date IS NULL)
  UNION ALL SELECT 'daily_ops_summary', 'delay_rate', 'not_null', (SELECT count(*) FROM ds WHERE delay_rate IS NULL)
  UNION ALL SELECT 'stage_weather', 'airport_code', 'not_null', (SELECT count(*) FROM sw WHERE airport_code IS NULL)
  UNION ALL SELECT 'fact_flights', 'date_key', 'relationships', (SELECT count(*) FROM ff WHERE date_key IS NOT NULL AND date_key NOT IN (SELECT date_key FROM dd WHERE date_key IS NOT NULL))
  UNION ALL SELECT 'fact_flights', 'origin_airport_key', 'relationships', (SELECT count(*) FROM ff WHERE origin_airport_key IS NOT NULL AND origin_airport_key NOT IN (SELECT airport_key FROM da WHERE airport_key IS NOT NULL))
  UNION ALL SELECT 'fact_flights', 'dest_airport_key', 'relationships', (SELECT count(*) FROM ff WHERE dest_airport_key IS NOT NULL AND dest_airport_key NOT IN (SELECT airport_key FROM da WHERE airport_key IS NOT NULL))
  UNION ALL SELECT 'fact_flights', 'airline_key', 'relationships', (SELECT count(*) FROM ff WHERE airline_key IS NOT NULL AND airline_key NOT IN (SELECT airline_key FROM dl WHERE airline_key IS NOT NULL))
  UNION ALL SELECT 'stage_flights', 'delay_bucket', 'accepted_values', (SELECT count(DISTINCT delay_bucket) FROM sf WHERE delay_bucket NOT IN ('early', 'on_time', 'minor_delay', 'major_delay', 'severe_delay', 'unknown'))
  UNION ALL SELECT 'fact_flight_delays', 'delay_cause', 'accepted_values', (SELECT count(DISTINCT delay_cause) FROM fd WHERE delay_cause NOT IN ('Carrier', 'Weather', 'NAS', 'Security', 'Late Aircraft'))
  UNION ALL SELECT 'flight_features', 'dep_hour', 'accepted_values', (SELECT count(DISTINCT dep_hour) FROM fe WHERE dep_hour NOT BETWEEN 0 AND 23)
  UNION ALL SELECT 'flight_features', 'distance_bucket', 'accepted_values', (SELECT count(DISTINCT distance_bucket) FROM fe WHERE distance_bucket NOT IN ('short', 'medium', 'long'))
  UNION ALL SELECT 'daily_ops_summary', 'delay_rate', 'expression', (SELECT count(*) FROM ds WHERE NOT coalesce(delay_rate >= 0 AND delay_rate <= 1, true))
  UNION ALL SELECT 'daily_ops_summary', 'total_flights', 'expression', (SELECT count(*) FROM ds WHERE NOT coalesce(total_flights > 0, true))
  UNION ALL SELECT 'daily_ops_summary', 'delayed_flights', 'expression', (SELECT count(*) FROM ds WHERE NOT coalesce(delayed_flights >= 0, true))
)
SELECT model, column_name, test, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM r
