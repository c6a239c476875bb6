-- Cancelled flights per reason and carrier with share of all cancellations.
WITH f AS ({{fact_flights}}), a AS ({{dim_airline}}),
g AS (
  SELECT coalesce(cancellation_reason, 'Unknown') AS cancellation_reason, a.carrier_code, a.carrier_name,
         count(*) AS cancelled_flights
  FROM f JOIN a ON f.airline_key = a.airline_key WHERE is_cancelled GROUP BY 1, 2, 3
)
SELECT *, round(100.0 * cancelled_flights / sum(cancelled_flights) OVER (), 2) AS pct_of_all_cancellations FROM g
