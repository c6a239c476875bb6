-- Codes served at either end of staged flights, with roles, city and state.
WITH f AS ({{stage_flights}}), a AS ({{stage_airports}}),
e AS (SELECT origin_airport AS code, true AS o, false AS d FROM f UNION ALL SELECT dest_airport, false, true FROM f)
SELECT e.code AS airport_code, a.city, a.state, bool_or(o) AS is_origin, bool_or(d) AS is_dest
FROM e LEFT JOIN a ON e.code = a.airport_code GROUP BY 1, 2, 3
