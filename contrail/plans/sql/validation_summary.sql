-- Totals of the contract check run and the strict verdict.
WITH r AS (SELECT * FROM ({{raw_flight_checks}}) UNION ALL SELECT * FROM ({{raw_reference_checks}}))
SELECT count(*) AS total, count(*) FILTER (WHERE success) AS passed, count(*) FILTER (WHERE NOT success) AS failed,
       count(*) FILTER (WHERE NOT success AND severity = 'critical') AS critical_failed,
       count(*) FILTER (WHERE NOT success AND severity = 'critical') = 0 AS strict_ok
FROM r
