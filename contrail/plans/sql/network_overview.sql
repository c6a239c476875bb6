-- Network totals with flight-weighted on-time share and mean arrival delay.
WITH k AS ({{operational_kpis}})
SELECT CAST(coalesce(sum(total_flights), 0) AS BIGINT) AS total_flights,
       CAST(coalesce(sum(cancelled_flights), 0) AS BIGINT) AS cancelled_flights,
       100.0 * coalesce(sum(cancelled_flights), 0) / greatest(coalesce(sum(total_flights), 0), 1) AS cancellation_pct,
       coalesce(sum(on_time_pct * total_flights), 0) / greatest(sum(total_flights), 1) AS on_time_pct,
       coalesce(sum(avg_arr_delay_min * total_flights), 0) / greatest(sum(total_flights), 1) AS avg_arr_delay_min
FROM k
