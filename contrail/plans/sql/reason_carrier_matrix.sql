-- Cancelled flights per carrier, one count column per reason.
SELECT carrier_code,
       count(*) FILTER (WHERE cancellation_reason = 'Carrier') AS carrier,
       count(*) FILTER (WHERE cancellation_reason = 'Weather') AS weather,
       count(*) FILTER (WHERE cancellation_reason = 'National Air System') AS national_air_system,
       count(*) FILTER (WHERE cancellation_reason = 'Security') AS security,
       count(*) FILTER (WHERE cancellation_reason IS NULL) AS unknown
FROM ({{fact_flights}}) WHERE is_cancelled GROUP BY 1
