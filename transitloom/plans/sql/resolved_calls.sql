WITH names AS (
  SELECT stop_id, min(stop) AS stop FROM stop_aliases WHERE network = 'bus' GROUP BY stop_id
)
SELECT s.trip_id, s.stop_sequence, s.stop_id, s.departure_time, n.stop
FROM stop_times s JOIN names n ON s.stop_id = n.stop_id
