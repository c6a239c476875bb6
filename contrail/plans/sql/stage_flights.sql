-- Newest version per flight, normalized, sentinels removed, known airports only, derived flags.
WITH stage_airports AS ({{stage_airports}}),
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY flight_id ORDER BY _loaded_at DESC) AS rn FROM flight_legs
  ) WHERE rn = 1
),
norm AS (
  SELECT
    flight_id, flight_date, upper(trim(carrier_code, ' ')) AS carrier_code, flight_number,
    nullif(trim(tail_number, ' '), '') AS tail_number,
    upper(trim(origin, ' ')) AS origin_airport, upper(trim(dest, ' ')) AS dest_airport,
    scheduled_departure_min,
    CAST(flight_date AS TIMESTAMP) + to_minutes(scheduled_departure_min) AS scheduled_departure_ts,
    distance_miles, scheduled_air_time_min,
    nullif(dep_delay_min, -9999) AS dep_delay_min, nullif(arr_delay_min, -9999) AS arr_delay_min,
    cancelled <> 0 AS is_cancelled, nullif(trim(cancellation_code, ' '), '') AS cancellation_code,
    diverted <> 0 AS is_diverted,
    carrier_delay_min, weather_delay_min, nas_delay_min, security_delay_min, late_aircraft_delay_min
  FROM latest
)
SELECT *,
  CASE cancellation_code WHEN 'A' THEN 'Carrier' WHEN 'B' THEN 'Weather'
       WHEN 'C' THEN 'National Air System' WHEN 'D' THEN 'Security' END AS cancellation_reason,
  arr_delay_min >= 15 AS is_delayed,
  CASE WHEN is_cancelled OR is_diverted THEN false ELSE coalesce(arr_delay_min < 15, false) END AS is_on_time,
  CASE WHEN arr_delay_min IS NULL THEN 'unknown' WHEN arr_delay_min < 0 THEN 'early'
       WHEN arr_delay_min < 15 THEN 'on_time' WHEN arr_delay_min < 60 THEN 'minor_delay'
       WHEN arr_delay_min < 180 THEN 'major_delay' ELSE 'severe_delay' END AS delay_bucket
FROM norm
WHERE origin_airport IN (SELECT airport_code FROM stage_airports)
  AND dest_airport IN (SELECT airport_code FROM stage_airports)
