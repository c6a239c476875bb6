-- Carrier dimension with hashed key and carrier type.
SELECT md5(carrier_code) AS airline_key, carrier_code, carrier_name, is_low_cost, fleet_size, founded_year,
       CASE WHEN is_low_cost THEN 'Low-Cost Carrier' ELSE 'Legacy/Network Carrier' END AS carrier_type
FROM ({{stage_carriers}})
