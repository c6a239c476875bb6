-- Row counts of the nine exported tables.
SELECT 'fact_flights' AS table_name, count(*) AS rows FROM ({{fact_flights}})
UNION ALL SELECT 'fact_flight_delays', count(*) FROM ({{fact_flight_delays}})
UNION ALL SELECT 'dim_airport', count(*) FROM ({{dim_airport}})
UNION ALL SELECT 'dim_airline', count(*) FROM ({{dim_airline}})
UNION ALL SELECT 'dim_date', count(*) FROM ({{dim_date}})
UNION ALL SELECT 'route_performance', count(*) FROM ({{route_performance}})
UNION ALL SELECT 'delay_trends', count(*) FROM ({{delay_trends}})
UNION ALL SELECT 'cancellations', count(*) FROM ({{cancellations_by_reason_carrier}})
UNION ALL SELECT 'operational_kpis', count(*) FROM ({{operational_kpis}})
