-- First failing check per submitted request.
WITH cl AS ({{carrier_lookup}})
SELECT request_id, reason IS NULL AS accepted, reason AS reject_reason FROM (
  SELECT request_id,
    CASE WHEN carrier_code IS NULL OR length(carrier_code) NOT IN (2, 3) THEN 'carrier_code'
         WHEN origin IS NULL OR length(origin) <> 3 THEN 'origin'
         WHEN dest IS NULL OR length(dest) <> 3 THEN 'dest'
         WHEN flight_date IS NULL OR NOT regexp_full_match(flight_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              OR try_strptime(flight_date, '%Y-%m-%d') IS NULL
              OR strftime(try_strptime(flight_date, '%Y-%m-%d'), '%Y-%m-%d') <> flight_date THEN 'flight_date'
         WHEN dep_hour IS NULL OR dep_hour < 0 OR dep_hour > 23 THEN 'dep_hour'
         WHEN upper(carrier_code) NOT IN (SELECT carrier_code FROM cl) THEN 'unknown_carrier'
    END AS reason
  FROM flight_requests
)
