-- Per origin and hour: median congestion rounded half to even.
SELECT origin_airport, dep_hour, CAST(round_even(median(scheduled_departures_hour), 0) AS INTEGER) AS scheduled_departures_hour
FROM ({{flight_features}}) GROUP BY 1, 2
