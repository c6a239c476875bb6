-- Each flight with its origin airport's weather of the day, zero-filled when missing.
WITH f AS ({{fact_flights}}), w AS (SELECT DISTINCT weather_date, airport_code, is_severe, precipitation_in FROM ({{stage_weather}}))
SELECT f.flight_id, f.flight_date, f.origin_airport,
       CASE WHEN w.is_severe THEN 1 ELSE 0 END AS origin_severe,
       coalesce(w.precipitation_in, 0.0) AS origin_precip_in,
       w.airport_code IS NOT NULL AS weather_matched
FROM f LEFT JOIN w ON w.weather_date = f.flight_date AND w.airport_code = f.origin_airport
