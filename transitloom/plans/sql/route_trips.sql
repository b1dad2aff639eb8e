SELECT DISTINCT route_id, trip_id
FROM trips
WHERE trip_id IS NOT NULL
  AND route_id IN ('7301', '7302', '7303')
  AND service_id IN (SELECT service_id FROM calendar_dates WHERE date = '20261216')
