SELECT DISTINCT trip_id, route_id, service_id
FROM trips
WHERE trip_id IS NOT NULL
  AND service_id IN (SELECT service_id FROM calendar_dates WHERE date = '20261216')
