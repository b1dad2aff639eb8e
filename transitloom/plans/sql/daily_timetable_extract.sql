WITH bus_chosen AS (
  SELECT DISTINCT trip_id, route_id FROM trips
  WHERE route_id IN ('7301', '7302', '7303')
    AND service_id IN (SELECT service_id FROM calendar_dates WHERE date = '20261216')
), bus_names AS (
  SELECT stop_id, min(stop) AS stop FROM stop_aliases WHERE network = 'bus' GROUP BY stop_id
), bus_calls AS (
  SELECT c.route_id, s.trip_id,
         TRY_CAST(regexp_extract(s.stop_sequence, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) AS seq,
         s.stop_id, s.departure_time, n.stop
  FROM stop_times s JOIN bus_chosen c ON s.trip_id = c.trip_id JOIN bus_names n ON s.stop_id = n.stop_id
),
train_chosen AS (
  SELECT DISTINCT trip_id FROM stop_times
  WHERE stop_id IN ('600220', '600221')
    AND trip_id IN (SELECT trip_id FROM trips
                    WHERE service_id IN (SELECT service_id FROM calendar_dates WHERE date = '20261216'))
), train_names AS (
  SELECT stop_id, min(stop) AS stop FROM stop_aliases WHERE network = 'train' GROUP BY stop_id
), train_calls AS (
  SELECT s.trip_id,
         TRY_CAST(regexp_extract(s.stop_sequence, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) AS seq,
         s.stop_id, s.departure_time, n.stop
  FROM stop_times s JOIN train_chosen c ON s.trip_id = c.trip_id JOIN train_names n ON s.stop_id = n.stop_id
)
SELECT route_id AS "group", 'bus' AS network, trip_id,
       list({'stop': stop, 'time': departure_time}
            ORDER BY seq NULLS FIRST, departure_time NULLS FIRST, stop_id NULLS FIRST) AS stops
FROM bus_calls
GROUP BY route_id, trip_id

UNION ALL
SELECT 'trains' AS "group", 'train' AS network, trip_id,
       list({'stop': stop, 'time': departure_time}
            ORDER BY seq NULLS FIRST, departure_time NULLS FIRST, stop_id NULLS FIRST) AS stops
FROM train_calls
GROUP BY trip_id
