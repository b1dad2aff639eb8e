SELECT DISTINCT trip_id
FROM stop_times
WHERE stop_id IN ('600220', '600221') AND trip_id IS NOT NULL
