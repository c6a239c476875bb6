-- Row counts of the five dashboard datasets and the flight count in the provenance.
SELECT 'kpis' AS dataset, count(*) AS rows FROM ({{operational_kpis}})
UNION ALL SELECT 'trends', count(*) FROM ({{delay_trends}})
UNION ALL SELECT 'cancellations', count(*) FROM ({{cancellation_reason_shares}})
UNION ALL SELECT 'routes', count(*) FROM ({{route_performance}}) WHERE total_flights >= 20
UNION ALL SELECT 'airports', count(*) FROM ({{dim_airport}})
UNION ALL SELECT 'meta', count(*) FROM ({{fact_flights}})
