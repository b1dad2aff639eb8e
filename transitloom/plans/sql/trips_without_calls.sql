SELECT DISTINCT trip_id, route_id, service_id FROM trips
WHERE trip_id IS NOT NULL
  AND trip_id NOT IN (SELECT trip_id FROM stop_times WHERE trip_id IS NOT NULL)
