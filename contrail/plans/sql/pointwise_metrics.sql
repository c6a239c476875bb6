-- Brier, precision and recall at the validation F1 threshold, base rate and count per split.
WITH t AS (SELECT threshold FROM ({{f1_threshold}})),
v AS (SELECT split, route_delay_rate_30d AS s, CAST(is_delayed_dep AS DOUBLE) AS y FROM ({{split_features}}) WHERE split IN ('validation', 'test'))
SELECT split,
       round(avg((s - y) * (s - y)), 4) AS brier,
       round(CASE WHEN count(*) FILTER (WHERE s >= t.threshold) > 0
                  THEN count(*) FILTER (WHERE s >= t.threshold AND y = 1) / count(*) FILTER (WHERE s >= t.threshold) ELSE 0 END, 4) AS precision_at_t,
       round(CASE WHEN sum(y) > 0 THEN count(*) FILTER (WHERE s >= t.threshold AND y = 1) / sum(y) ELSE 0 END, 4) AS recall_at_t,
       round(avg(y), 4) AS base_rate, count(*) AS n, round(max(t.threshold), 4) AS threshold
FROM v, t GROUP BY split
