-- Per carrier: type and rate on its latest day.
SELECT carrier_code, min(carrier_type) AS carrier_type, arg_max(carrier_delay_rate_30d, flight_date) AS carrier_delay_rate_30d
FROM ({{flight_features}}) GROUP BY 1
