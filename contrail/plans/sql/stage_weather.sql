-- Typed weather rows; missing precipitation flagged and zero-filled.
SELECT weather_date, upper(trim(airport_code, ' ')) AS airport_code, temperature_f,
       precipitation_in, precipitation_in IS NULL AS is_precip_missing,
       coalesce(precipitation_in, 0.0) AS precipitation_in_filled,
       wind_speed_mph, visibility_mi, trim(conditions, ' ') AS conditions, is_severe <> 0 AS is_severe
FROM weather_daily
