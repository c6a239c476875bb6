-- The contract check suite on the raw airport, carrier (newest load) and weather tables.
WITH ap AS (SELECT * FROM airport_master), c AS (SELECT * FROM carrier_master WHERE _loaded_at = (SELECT max(_loaded_at) FROM carrier_master)),
w AS (SELECT * FROM weather_daily),
na AS (SELECT count(*) AS rows FROM ap), nc AS (SELECT count(*) AS rows FROM c), nw AS (SELECT count(*) AS rows FROM w),
ua AS (SELECT coalesce(sum(k) FILTER (WHERE k > 1), 0) AS dup FROM (SELECT airport_code, count(*) AS k FROM ap WHERE airport_code IS NOT NULL GROUP BY 1)),
uc AS (SELECT coalesce(sum(k) FILTER (WHERE k > 1), 0) AS dup FROM (SELECT carrier_code, count(*) AS k FROM c WHERE carrier_code IS NOT NULL GROUP BY 1)),
va AS (SELECT count(*) FILTER (WHERE airport_code IS NULL) AS u13, count(*) FILTER (WHERE length(airport_code) <> 3) AS u15,
              count(*) FILTER (WHERE latitude NOT BETWEEN -90 AND 90) AS u16, count(*) FILTER (WHERE longitude NOT BETWEEN -180 AND 180) AS u17 FROM ap),
vc AS (SELECT count(*) FILTER (WHERE carrier_code IS NULL) AS u18, count(*) FILTER (WHERE carrier_name IS NULL) AS u20 FROM c),
vw AS (SELECT count(*) FILTER (WHERE weather_date IS NULL) AS u21, count(*) FILTER (WHERE airport_code IS NULL) AS u22,
              count(*) FILTER (WHERE precipitation_in IS NULL) AS u23, count(*) FILTER (WHERE temperature_f NOT BETWEEN -40 AND 130) AS u24,
              count(*) FILTER (WHERE is_severe IS NOT NULL AND is_severe NOT IN (0, 1)) AS u25 FROM w)
SELECT * FROM (
  SELECT 13 AS rule_no, 'airports' AS table_name, 'not_null' AS expectation, 'airport_code' AS column_name, 'critical' AS severity, u13 = 0 AS success, u13 AS unexpected_count, rows AS element_count FROM va, na WHERE rows > 0
  UNION ALL SELECT 14, 'airports', 'unique', 'airport_code', 'critical', dup = 0, dup, rows FROM ua, na WHERE rows > 0
  UNION ALL SELECT 15, 'airports', 'length_equal', 'airport_code', 'critical', u15 = 0, u15, rows FROM va, na WHERE rows > 0
  UNION ALL SELECT 16, 'airports', 'between', 'latitude', 'critical', u16 = 0, u16, rows FROM va, na WHERE rows > 0
  UNION ALL SELECT 17, 'airports', 'between', 'longitude', 'critical', u17 = 0, u17, rows FROM va, na WHERE rows > 0
  UNION ALL SELECT 18, 'carriers', 'not_null', 'carrier_code', 'critical', u18 = 0, u18, rows FROM vc, nc WHERE rows > 0
  UNION ALL SELECT 19, 'carriers', 'unique', 'carrier_code', 'critical', dup = 0, dup, rows FROM uc, nc WHERE rows > 0
  UNION ALL SELECT 20, 'carriers', 'not_null', 'carrier_name', 'critical', u20 = 0, u20, rows FROM vc, nc WHERE rows > 0
  UNION ALL SELECT 21, 'weather', 'not_null', 'weather_date', 'critical', u21 = 0, u21, rows FROM vw, nw WHERE rows > 0
  UNION ALL SELECT 22, 'weather', 'not_null', 'airport_code', 'critical', u22 = 0, u22, rows FROM vw, nw WHERE rows > 0
  UNION ALL SELECT 23, 'weather', 'not_null', 'precipitation_in', 'warn', (rows - u23) * 100 >= 95 * rows, u23, rows FROM vw, nw WHERE rows > 0
  UNION ALL SELECT 24, 'weather', 'between', 'temperature_f', 'warn', u24 = 0, u24, rows FROM vw, nw WHERE rows > 0
  UNION ALL SELECT 25, 'weather', 'in_set', 'is_severe', 'critical', u25 = 0, u25, rows FROM vw, nw WHERE rows > 0
)
