-- Delay minutes, flights and share per cause.
WITH g AS (SELECT delay_cause, CAST(sum(delay_minutes) AS BIGINT) AS delay_minutes, count(*) AS flights
           FROM ({{fact_flight_delays}}) GROUP BY 1)
SELECT *, round(100.0 * delay_minutes / sum(delay_minutes) OVER (), 2) AS share_pct FROM g
