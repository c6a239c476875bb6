-- Raw flight keys missing from staging, with the rule that removed them.
WITH a AS ({{stage_airports}}),
latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY flight_id ORDER BY _loaded_at DESC) AS rn
                 FROM flight_legs WHERE flight_id IS NOT NULL) WHERE rn = 1
),
m AS (
  SELECT flight_id, upper(trim(origin, ' ')) AS origin, upper(trim(dest, ' ')) AS dest FROM latest
  WHERE flight_id NOT IN (SELECT flight_id FROM ({{stage_flights}}))
)
SELECT flight_id,
       CASE WHEN origin IS NULL OR dest IS NULL THEN 'null_airport'
            WHEN origin NOT IN (SELECT airport_code FROM a) THEN 'unknown_origin'
            WHEN dest NOT IN (SELECT airport_code FROM a) THEN 'unknown_dest'
            ELSE 'unexplained' END AS reason,
       origin, dest
FROM m
