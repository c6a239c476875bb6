-- Daily cause totals as one row per day and cause.
WITH t AS ({{delay_trends}})
SELECT date_day, 'weather' AS cause, total_weather_delay_min AS minutes FROM t
UNION ALL SELECT date_day, 'carrier', total_carrier_delay_min FROM t
UNION ALL SELECT date_day, 'nas', total_nas_delay_min FROM t
UNION ALL SELECT date_day, 'late_aircraft', total_late_aircraft_delay_min FROM t
