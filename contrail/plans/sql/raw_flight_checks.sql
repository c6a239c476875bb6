-- The contract check suite on the raw flight table, one row per rule.
WITH f AS (SELECT * FROM flight_legs), a AS (SELECT DISTINCT airport_code FROM ({{stage_airports}})),
n AS (SELECT count(*) AS rows FROM f),
u AS (SELECT coalesce(sum(c) FILTER (WHERE c > 1), 0) AS dup FROM (SELECT flight_id, count(*) AS c FROM f WHERE flight_id IS NOT NULL GROUP BY 1)),
v AS (
  SELECT count(*) FILTER (WHERE flight_id IS NULL) AS u1, count(*) FILTER (WHERE flight_date IS NULL) AS u3,
         count(*) FILTER (WHERE carrier_code IS NULL) AS u4,
         count(*) FILTER (WHERE origin IS NOT NULL AND origin NOT IN (SELECT airport_code FROM a)) AS u5,
         count(*) FILTER (WHERE dest IS NOT NULL AND dest NOT IN (SELECT airport_code FROM a)) AS u6,
         count(*) FILTER (WHERE cancelled IS NOT NULL AND cancelled NOT IN (0, 1)) AS u7,
         count(*) FILTER (WHERE cancellation_code IS NOT NULL AND cancellation_code NOT IN ('A', 'B', 'C', 'D')) AS u8,
         count(*) FILTER (WHERE dep_delay_min NOT BETWEEN -120 AND 1800) AS u9,
         count(*) FILTER (WHERE arr_delay_min NOT BETWEEN -120 AND 1800) AS u10,
         count(*) FILTER (WHERE tail_number IS NULL) AS u11
  FROM f
)
SELECT * FROM (
  SELECT 1 AS rule_no, 'flights' AS table_name, 'not_null' AS expectation, 'flight_id' AS column_name, 'critical' AS severity, u1 = 0 AS success, u1 AS unexpected_count, rows AS element_count FROM v, n
  UNION ALL SELECT 2, 'flights', 'unique', 'flight_id', 'critical', dup = 0, dup, rows FROM u, n
  UNION ALL SELECT 3, 'flights', 'not_null', 'flight_date', 'critical', u3 = 0, u3, rows FROM v, n
  UNION ALL SELECT 4, 'flights', 'not_null', 'carrier_code', 'critical', u4 = 0, u4, rows FROM v, n
  UNION ALL SELECT 5, 'flights', 'in_set', 'origin', 'critical', u5 = 0, u5, rows FROM v, n
  UNION ALL SELECT 6, 'flights', 'in_set', 'dest', 'critical', u6 = 0, u6, rows FROM v, n
  UNION ALL SELECT 7, 'flights', 'in_set', 'cancelled', 'critical', u7 = 0, u7, rows FROM v, n
  UNION ALL SELECT 8, 'flights', 'in_set', 'cancellation_code', 'warn', u8 = 0, u8, rows FROM v, n
  UNION ALL SELECT 9, 'flights', 'between', 'dep_delay_min', 'critical', u9 = 0, u9, rows FROM v, n
  UNION ALL SELECT 10, 'flights', 'between', 'arr_delay_min', 'warn', u10 = 0, u10, rows FROM v, n
  UNION ALL SELECT 11, 'flights', 'not_null', 'tail_number', 'warn', (rows - u11) * 100 >= 99 * rows, u11, rows FROM v, n
  UNION ALL SELECT 12, 'flights', 'row_count', NULL, 'warn', rows BETWEEN 1000 AND 5000000, NULL, NULL FROM n
)
