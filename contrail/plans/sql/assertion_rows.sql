-- Offending rows of the custom assertions.
SELECT 'positive_distance' AS assertion, CAST(flight_id AS VARCHAR) AS subject, distance_miles AS value
  FROM ({{fact_flights}}) WHERE distance_miles IS NULL OR distance_miles <= 0
UNION ALL SELECT 'on_time_bounds', route, on_time_pct FROM ({{route_performance}}) WHERE on_time_pct < 0 OR on_time_pct > 100
UNION ALL SELECT 'on_time_bounds', carrier_code, on_time_pct FROM ({{operational_kpis}}) WHERE on_time_pct < 0 OR on_time_pct > 100
