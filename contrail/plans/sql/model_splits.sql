-- Feature rows inside the train, validation and test windows.
SELECT flight_id, flight_date,
       CASE WHEN flight_date BETWEEN DATE '2024-02-01' AND DATE '2024-05-31' THEN 'train'
            WHEN flight_date BETWEEN DATE '2024-06-01' AND DATE '2024-06-30' THEN 'validation'
            WHEN flight_date BETWEEN DATE '2025-01-01' AND DATE '2025-01-31' THEN 'test' END AS split
FROM ({{flight_features}})
WHERE flight_date BETWEEN DATE '2024-02-01' AND DATE '2024-06-30' OR flight_date BETWEEN DATE '2025-01-01' AND DATE '2025-01-31'
