WITH chosen AS (
  SELECT DISTINCT trip_id, route_id FROM trips
  WHERE trip_id IS NOT NULL
    AND service_id IN (SELECT service_id FROM calendar_dates WHERE date = '20261216')
), names AS (
  SELECT stop_id, min(stop) AS stop FROM stop_aliases WHERE network = 'bus' GROUP BY stop_id
), calls AS (
  SELECT c.route_id, s.trip_id,
         TRY_CAST(regexp_extract(s.stop_sequence, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) AS seq,
         s.stop_id, s.departure_time, n.stop
  FROM stop_times s JOIN chosen c ON s.trip_id = c.trip_id JOIN names n ON s.stop_id = n.stop_id
)
SELECT route_id, trip_id, CAST(count(*) AS INTEGER) AS n_calls,
       list({'stop': stop, 'time': departure_time}
            ORDER BY seq NULLS FIRST, departure_time NULLS FIRST, stop_id NULLS FIRST) AS stops
FROM calls
GROUP BY route_id, trip_id
