-- Staged flights with computed foreign keys and zero-filled cause minutes.
SELECT flight_id, CAST(strftime(flight_date, '%Y%m%d') AS INTEGER) AS date_key,
       md5(origin_airport) AS origin_airport_key, md5(dest_airport) AS dest_airport_key,
       md5(carrier_code) AS airline_key, flight_date, carrier_code, flight_number, tail_number,
       origin_airport, dest_airport, scheduled_departure_ts, distance_miles, scheduled_air_time_min,
       dep_delay_min, arr_delay_min, is_cancelled, cancellation_code, cancellation_reason, is_diverted,
       is_delayed, is_on_time, delay_bucket,
       coalesce(carrier_delay_min, 0) AS carrier_delay_min, coalesce(weather_delay_min, 0) AS weather_delay_min,
       coalesce(nas_delay_min, 0) AS nas_delay_min, coalesce(security_delay_min, 0) AS security_delay_min,
       coalesce(late_aircraft_delay_min, 0) AS late_aircraft_delay_min
FROM ({{stage_flights}})
