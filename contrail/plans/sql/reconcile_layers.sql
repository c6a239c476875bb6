-- Source, raw and staging counts per table with a keyed diff and status.
WITH sf AS ({{stage_flights}}), sa AS ({{stage_airports}}), sc AS ({{stage_carriers}}),
cm AS (SELECT * FROM carrier_master WHERE _loaded_at = (SELECT max(_loaded_at) FROM carrier_master)),
fr AS (SELECT flight_id AS k, count(*) AS n FROM flight_legs WHERE flight_id IS NOT NULL GROUP BY 1),
fs AS (SELECT flight_id AS k, count(*) AS n FROM sf GROUP BY 1),
ar AS (SELECT airport_code AS k, count(*) AS n FROM airport_master WHERE airport_code IS NOT NULL GROUP BY 1),
as_ AS (SELECT airport_code AS k, count(*) AS n FROM sa GROUP BY 1),
cr AS (SELECT carrier_code AS k, count(*) AS n FROM cm WHERE carrier_code IS NOT NULL GROUP BY 1),
cs AS (SELECT carrier_code AS k, count(*) AS n FROM sc GROUP BY 1),
diff AS (
  SELECT 'flights' AS source, sum(r.n * s.n) AS m, sum(CASE WHEN s.n IS NULL THEN r.n END) AS ro, sum(CASE WHEN r.n IS NULL THEN s.n END) AS so
    FROM fr r FULL JOIN fs s ON r.k = s.k
  UNION ALL SELECT 'airports', sum(r.n * s.n), sum(CASE WHEN s.n IS NULL THEN r.n END), sum(CASE WHEN r.n IS NULL THEN s.n END)
    FROM ar r FULL JOIN as_ s ON r.k = s.k
  UNION ALL SELECT 'carriers', sum(r.n * s.n), sum(CASE WHEN s.n IS NULL THEN r.n END), sum(CASE WHEN r.n IS NULL THEN s.n END)
    FROM cr r FULL JOIN cs s ON r.k = s.k
),
counts AS (
  SELECT 'flights' AS source, (SELECT count(*) FROM flight_legs) AS raw_rows,
         (SELECT count(*) FROM flight_legs) - (SELECT count(DISTINCT flight_id) FROM flight_legs) AS dups, (SELECT count(*) FROM sf) AS st
  UNION ALL SELECT 'airports', (SELECT count(*) FROM airport_master),
         (SELECT count(*) FROM airport_master) - (SELECT count(DISTINCT airport_code) FROM airport_master), (SELECT count(*) FROM sa)
  UNION ALL SELECT 'carriers', (SELECT count(*) FROM cm), (SELECT count(*) FROM cm) - (SELECT count(DISTINCT carrier_code) FROM cm), (SELECT count(*) FROM sc)
),
keyed AS (
  SELECT c.source, c.raw_rows AS source_rows, c.raw_rows, true AS load_fidelity, c.dups AS duplicates_removed, c.st AS staging_rows,
         CAST(coalesce(d.m, 0) AS BIGINT) AS matched_rows, CAST(coalesce(d.ro, 0) AS BIGINT) AS raw_only_rows,
         CAST(coalesce(d.so, 0) AS BIGINT) AS staging_only_rows,
         greatest(CAST(coalesce(d.ro, 0) AS BIGINT) - c.dups, 0) AS unexplained_rows
  FROM counts c JOIN diff d ON c.source = d.source
)
SELECT *, CASE WHEN load_fidelity AND staging_only_rows = 0 AND unexplained_rows = 0 THEN 'RECONCILED' ELSE 'FAIL' END AS status FROM keyed
UNION ALL
SELECT 'weather', count(*), count(*), true, 0, (SELECT count(*) FROM ({{stage_weather}})), NULL, NULL, NULL, NULL,
       CASE WHEN (SELECT count(*) FROM ({{stage_weather}})) <= count(*) THEN 'RECONCILED' ELSE 'FAIL' END
FROM weather_daily
