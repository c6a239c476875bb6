-- The newest carrier load with normalized code and name.
SELECT upper(trim(carrier_code, ' ')) AS carrier_code, trim(carrier_name, ' ') AS carrier_name,
       is_low_cost, fleet_size, founded_year
FROM carrier_master
WHERE _loaded_at = (SELECT max(_loaded_at) FROM carrier_master)
