-- Rows, distinct keys, NULL keys and surplus rows per raw keyed table.
WITH c AS (SELECT * FROM carrier_master WHERE _loaded_at = (SELECT max(_loaded_at) FROM carrier_master)),
t AS (
  SELECT 'flight_legs' AS table_name, count(*) AS rows, count(DISTINCT flight_id) AS distinct_keys,
         count(*) FILTER (WHERE flight_id IS NULL) AS null_keys FROM flight_legs
  UNION ALL SELECT 'airport_master', count(*), count(DISTINCT airport_code), count(*) FILTER (WHERE airport_code IS NULL) FROM airport_master
  UNION ALL SELECT 'carrier_master', count(*), count(DISTINCT carrier_code), count(*) FILTER (WHERE carrier_code IS NULL) FROM c
)
SELECT table_name, rows, distinct_keys, null_keys, rows - distinct_keys AS duplicates FROM t
