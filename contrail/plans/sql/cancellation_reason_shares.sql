-- Cancellations per reason with share.
WITH g AS (SELECT cancellation_reason, CAST(sum(cancelled_flights) AS BIGINT) AS cancelled_flights
           FROM ({{cancellations_by_reason_carrier}}) GROUP BY 1)
SELECT *, round(100.0 * cancelled_flights / sum(cancelled_flights) OVER (), 2) AS pct_of_all_cancellations FROM g
