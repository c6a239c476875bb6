-- Newest listing per normalized airport code, with cleaned text.
SELECT
  airport_code,
  trim(airport_name, ' ') AS airport_name,
  CASE WHEN city IS NULL THEN NULL ELSE
    array_to_string(list_transform(string_split(lower(trim(city, ' ')), ' '),
                                   lambda w: upper(w[1:1]) || w[2:]), ' ')
  END AS city,
  upper(trim(state, ' ')) AS state,
  latitude, longitude, tz_offset, hub_weight
FROM (
  SELECT *, row_number() OVER (PARTITION BY airport_code ORDER BY _loaded_at DESC) AS rn
  FROM (SELECT * REPLACE (upper(trim(airport_code, ' ')) AS airport_code) FROM airport_master)
)
WHERE rn = 1
