-- Flights per airport with the airport in the origin role.
SELECT a.airport_code, a.airport_name, a.city, a.state, 'origin' AS role, count(*) AS flights
FROM ({{fact_flights}}) f JOIN ({{dim_airport}}) a ON f.origin_airport_key = a.airport_key
GROUP BY 1, 2, 3, 4
