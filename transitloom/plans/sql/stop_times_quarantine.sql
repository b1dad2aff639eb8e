WITH checked AS (
  SELECT s.*,
         s.trip_id IS NULL AS null_trip,
         s.trip_id IS NULL OR s.trip_id NOT IN (SELECT trip_id FROM trips WHERE trip_id IS NOT NULL) AS unknown_trip,
         s.stop_id IS NULL AS null_stop,
         s.stop_id IS NULL OR s.stop_id NOT IN (SELECT stop_id FROM stops WHERE stop_id IS NOT NULL) AS unknown_stop,
         TRY_CAST(regexp_extract(stop_sequence, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) IS NULL AS bad_sequence,
         s.departure_time IS NOT NULL AND (CASE WHEN regexp_full_match(departure_time, '[0-9]{1,2}:[0-5][0-9]:[0-5][0-9]') THEN CAST(split_part(departure_time, ':', 1) AS BIGINT) * 3600 + CAST(split_part(departure_time, ':', 2) AS BIGINT) * 60 + CAST(split_part(departure_time, ':', 3) AS BIGINT) END) IS NULL AS bad_time
  FROM stop_times s
)
SELECT trip_id, stop_sequence, stop_id, arrival_time, departure_time, stop_headsign, pickup_type,
       drop_off_type, shape_dist_traveled,
       CASE WHEN null_trip THEN 'null_trip' WHEN unknown_trip THEN 'unknown_trip'
            WHEN null_stop THEN 'null_stop' WHEN unknown_stop THEN 'unknown_stop'
            WHEN bad_sequence THEN 'bad_sequence' WHEN bad_time THEN 'bad_time' END AS reason
FROM checked
WHERE null_trip OR unknown_trip OR null_stop OR unknown_stop OR bad_sequence OR bad_time
