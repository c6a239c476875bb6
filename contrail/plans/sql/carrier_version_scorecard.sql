-- Each flight under the version of its carrier that was valid on its day.
WITH facts AS (SELECT * FROM ({{fact_flights}})),
versions AS (SELECT *, CAST(valid_from AS DATE) AS from_day FROM ({{carrier_history_scd2}})),
matched AS (
  SELECT f.*, (SELECT max(v.valid_from) FROM versions v WHERE v.carrier_code = f.carrier_code AND v.from_day <= f.flight_date) AS version_from
  FROM facts f
)
SELECT m.carrier_code, m.version_from AS valid_from, any_value(v.carrier_name) AS carrier_name,
  any_value(v.is_low_cost) AS is_low_cost, any_value(v.fleet_size) AS fleet_size,
  count(*) AS total_flights, count(*) FILTER (WHERE m.is_cancelled) AS cancelled_flights,
  round(100.0 * count(*) FILTER (WHERE m.is_on_time) / nullif(count(*) FILTER (WHERE NOT m.is_cancelled), 0), 2) AS on_time_pct,
  round(avg(m.arr_delay_min) FILTER (WHERE NOT m.is_cancelled), 2) AS avg_arr_delay_min
FROM matched m LEFT JOIN versions v ON v.carrier_code = m.carrier_code AND v.valid_from = m.version_from
GROUP BY m.carrier_code, m.version_from
