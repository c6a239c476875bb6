-- Per non-NULL flight key: raw and staged row counts and class.
WITH r AS (SELECT flight_id, count(*) AS n FROM flight_legs WHERE flight_id IS NOT NULL GROUP BY 1),
s AS (SELECT flight_id, count(*) AS n FROM ({{stage_flights}}) GROUP BY 1)
SELECT coalesce(r.flight_id, s.flight_id) AS flight_id, coalesce(r.n, 0) AS raw_rows, coalesce(s.n, 0) AS staging_rows,
       CASE WHEN r.n > 0 AND s.n > 0 THEN 'matched' WHEN r.n > 0 THEN 'raw_only' ELSE 'staging_only' END AS class
FROM r FULL OUTER JOIN s ON r.flight_id = s.flight_id
