-- Routes with at least 100 flights (no endpoint filter).
SELECT * FROM ({{route_performance}}) WHERE total_flights >= 100
