-- Flights per arrival-delay bucket with share of all flights.
WITH g AS (SELECT delay_bucket, count(*) AS flights FROM ({{fact_flights}}) GROUP BY 1)
SELECT delay_bucket, flights, flights / sum(flights) OVER () AS share FROM g
