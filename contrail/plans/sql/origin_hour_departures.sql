-- Departures per origin, day and scheduled hour over departed flights with a known delay.
SELECT origin_airport, flight_date, CAST(hour(scheduled_departure_ts) AS INTEGER) AS dep_hour,
       count(*) AS scheduled_departures_hour
FROM ({{fact_flights}}) WHERE NOT is_cancelled AND dep_delay_min IS NOT NULL GROUP BY 1, 2, 3
