WITH rows AS (SELECT DISTINCT * FROM stop_times WHERE trip_id IS NOT NULL),
patterns AS (
  SELECT trip_id, list(stop_id ORDER BY TRY_CAST(regexp_extract(stop_sequence, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) NULLS FIRST, departure_time NULLS FIRST, stop_id NULLS FIRST) AS pattern
  FROM rows GROUP BY trip_id
)
SELECT t.route_id, p.pattern, count(DISTINCT p.trip_id) AS n_trips, min(p.trip_id) AS example_trip,
       CAST(len(p.pattern) AS INTEGER) AS n_stops
FROM patterns p JOIN (SELECT DISTINCT trip_id, route_id FROM trips) t ON t.trip_id = p.trip_id
GROUP BY t.route_id, p.pattern
