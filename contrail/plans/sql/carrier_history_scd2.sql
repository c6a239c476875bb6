-- Type-2 carrier history from the carrier loads in time order.
WITH s AS (
  SELECT upper(trim(carrier_code, ' ')) AS carrier_code, trim(carrier_name, ' ') AS carrier_name, is_low_cost,
         fleet_size, founded_year, _loaded_at AS t FROM carrier_master
),
c AS (
  SELECT *, lag(t) OVER w AS prev_t,
         (lag(carrier_name) OVER w IS DISTINCT FROM carrier_name) OR (lag(is_low_cost) OVER w IS DISTINCT FROM is_low_cost)
         OR (lag(fleet_size) OVER w IS DISTINCT FROM fleet_size) AS changed
  FROM s WINDOW w AS (PARTITION BY carrier_code ORDER BY t)
),
v AS (SELECT * FROM c WHERE prev_t IS NULL OR changed)
SELECT carrier_code, carrier_name, is_low_cost, fleet_size, founded_year,
       t AS valid_from, lead(t) OVER (PARTITION BY carrier_code ORDER BY t) AS valid_to
FROM v
