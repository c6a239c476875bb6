-- Exact ROC AUC and average precision of route_delay_rate_30d per evaluation split.
WITH v AS (SELECT split, route_delay_rate_30d AS s, is_delayed_dep AS y FROM ({{split_features}}) WHERE split IN ('validation', 'test')),
g AS (SELECT split, s, count(*) FILTER (WHERE y) AS pos, count(*) FILTER (WHERE NOT y) AS neg FROM v GROUP BY 1, 2),
c AS (SELECT *, sum(pos) OVER (PARTITION BY split ORDER BY s DESC) AS cp, sum(neg) OVER (PARTITION BY split ORDER BY s DESC) AS cn,
             sum(pos) OVER (PARTITION BY split) AS P, sum(neg) OVER (PARTITION BY split) AS N FROM g)
SELECT split,
       CASE WHEN max(P) > 0 AND max(N) > 0 THEN round(sum(neg * (cp - pos + 0.5 * pos)) / (max(P) * max(N)), 4) END AS auc,
       CASE WHEN max(P) > 0 AND max(N) > 0 THEN round(sum(pos * (cp / (cp + cn))) / max(P), 4) END AS avg_precision
FROM c GROUP BY 1
