-- Weather class and severe flag per airport-day.
WITH w AS (SELECT DISTINCT weather_date, airport_code, temperature_f, precipitation_in, wind_speed_mph, visibility_mi, conditions
           FROM ({{stage_weather}})),
c AS (
  SELECT weather_date, airport_code, wind_speed_mph, visibility_mi,
         CASE WHEN temperature_f < 34 AND precipitation_in > 0.05 THEN 'Snow'
              WHEN precipitation_in > 0.30 AND temperature_f > 55 THEN 'Thunderstorm'
              WHEN precipitation_in > 0.05 THEN 'Rain'
              WHEN wind_speed_mph > 18 THEN 'Cloudy'
              ELSE conditions END AS weather_class
  FROM w
)
SELECT weather_date, airport_code, weather_class,
       coalesce(weather_class IN ('Snow', 'Thunderstorm') OR wind_speed_mph > 28 OR visibility_mi < 1.5, false) AS severe
FROM c
