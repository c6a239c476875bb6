-- Precision among the top tenth by route_delay_rate_30d (ties by flight_id) and lift per split.
WITH v AS (SELECT split, flight_id, route_delay_rate_30d AS s, CAST(is_delayed_dep AS DOUBLE) AS y
           FROM ({{split_features}}) WHERE split IN ('validation', 'test')),
r AS (SELECT *, row_number() OVER (PARTITION BY split ORDER BY s DESC, flight_id) AS rn,
             count(*) OVER (PARTITION BY split) AS n, avg(y) OVER (PARTITION BY split) AS base FROM v),
k AS (SELECT split, greatest(1, max(n) // 10) AS k, max(base) AS base FROM r GROUP BY 1),
top AS (SELECT r.split, avg(r.y) AS p FROM r JOIN k ON r.split = k.split WHERE r.rn <= k.k GROUP BY 1)
SELECT k.split, CAST(k.k AS BIGINT) AS k, round(top.p, 4) AS precision_top, round(top.p / greatest(k.base, 1e-9), 2) AS lift
FROM k JOIN top ON k.split = top.split
