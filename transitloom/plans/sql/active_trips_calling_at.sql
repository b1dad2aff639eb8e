SELECT DISTINCT trip_id
FROM stop_times
WHERE stop_id IN ('600220', '600221') AND trip_id IS NOT NULL
  AND trip_id IN (
    SELECT trip_id FROM trips
    WHERE service_id IN (SELECT service_id FROM calendar_dates WHERE date = '20261216'))
