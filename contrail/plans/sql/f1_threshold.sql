-- Validation threshold on route_delay_rate_30d maximizing F1; smallest on ties.
WITH v AS (SELECT route_delay_rate_30d AS s, is_delayed_dep AS y FROM ({{split_features}}) WHERE split = 'validation'),
g AS (SELECT s, count(*) FILTER (WHERE y) AS pos, count(*) FILTER (WHERE NOT y) AS neg FROM v GROUP BY 1),
c AS (SELECT s, sum(pos) OVER (ORDER BY s DESC) AS tp, sum(neg) OVER (ORDER BY s DESC) AS fp,
             sum(pos) OVER () AS p FROM g),
m AS (SELECT s AS threshold, tp / (tp + fp) AS precision, CASE WHEN p > 0 THEN tp / p ELSE 0 END AS recall FROM c)
SELECT threshold, 2 * precision * recall / greatest(precision + recall, 1e-9) AS f1, precision, recall
FROM m ORDER BY f1 DESC, threshold ASC LIMIT 1
