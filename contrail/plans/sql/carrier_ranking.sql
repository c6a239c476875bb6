-- Carriers ranked by on-time share, NULL last, then code.
SELECT CAST(row_number() OVER (ORDER BY on_time_pct DESC NULLS LAST, carrier_code) AS INTEGER) AS position,
       carrier_code, carrier_name, on_time_pct, total_flights
FROM ({{operational_kpis}})
