WITH names AS (
  SELECT stop_id, min(stop) AS stop FROM stop_aliases WHERE network = 'bus' GROUP BY stop_id
), calls AS (
  SELECT s.trip_id,
         TRY_CAST(regexp_extract(s.stop_sequence, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) AS seq,
         s.stop_id, s.departure_time, n.stop
  FROM stop_times s JOIN names n ON s.stop_id = n.stop_id
  WHERE s.trip_id IN ('200000001', '200000010', '200000200', '200000400', '200000800', '200001000')
)
SELECT trip_id,
       list({'stop': stop, 'time': departure_time}
            ORDER BY seq NULLS FIRST, departure_time NULLS FIRST, stop_id NULLS FIRST) AS stops
FROM calls
GROUP BY trip_id
