-- Flight ids shared by more than one distinct natural key.
WITH k AS (
  SELECT flight_id, flight_date, upper(trim(carrier_code, ' ')) AS c, flight_number, upper(trim(origin, ' ')) AS o,
         scheduled_departure_min, count(*) AS n
  FROM flight_legs GROUP BY ALL
)
SELECT flight_id, count(*) AS natural_keys, CAST(sum(n) AS BIGINT) AS rows FROM k GROUP BY 1 HAVING count(*) > 1
