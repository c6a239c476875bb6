-- Provenance of the public extract: flight count and date range of the fact.
SELECT count(*) AS flights, min(flight_date) AS first_date, max(flight_date) AS last_date FROM ({{fact_flights}})
