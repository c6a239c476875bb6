-- The streamed table equals staging over the whole feed, with the kept version's load time.
WITH a AS ({{stage_airports}}),
latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY flight_id ORDER BY _loaded_at DESC) AS rn FROM flight_legs) WHERE rn = 1),
s AS ({{stage_flights}})
SELECT s.flight_id, s.flight_date, s.carrier_code, s.origin_airport, s.dest_airport, s.dep_delay_min, s.arr_delay_min,
       s.is_cancelled, s.is_diverted, s.delay_bucket, latest._loaded_at AS version_loaded_at
FROM s JOIN latest USING (flight_id)
