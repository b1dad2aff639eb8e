WITH active AS (
  SELECT DISTINCT trip_id FROM trips
  WHERE service_id IN (SELECT service_id FROM calendar_dates WHERE date = '20261216')
)
SELECT stop_id, count(*) AS n_calls, count(DISTINCT trip_id) AS n_trips
FROM stop_times
WHERE trip_id IN (SELECT trip_id FROM active) AND stop_id IS NOT NULL
  AND stop_id NOT IN (SELECT stop_id FROM stop_aliases WHERE network = 'bus')
GROUP BY stop_id
