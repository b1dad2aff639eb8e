WITH active AS (
  SELECT DISTINCT trip_id, route_id FROM trips
  WHERE trip_id IS NOT NULL
    AND service_id IN (SELECT service_id FROM calendar_dates WHERE date = '20261216')
), day_rows AS (
  SELECT DISTINCT * FROM stop_times WHERE trip_id IN (SELECT trip_id FROM active)
), calls AS (
  SELECT trip_id, TRY_CAST(regexp_extract(stop_sequence, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) AS seq, stop_id, departure_time, arrival_time,
         CASE WHEN regexp_full_match(departure_time, '[0-9]{1,2}:[0-5][0-9]:[0-5][0-9]') THEN CAST(split_part(departure_time, ':', 1) AS BIGINT) * 3600 + CAST(split_part(departure_time, ':', 2) AS BIGINT) * 60 + CAST(split_part(departure_time, ':', 3) AS BIGINT) END AS dep_s, CASE WHEN regexp_full_match(arrival_time, '[0-9]{1,2}:[0-5][0-9]:[0-5][0-9]') THEN CAST(split_part(arrival_time, ':', 1) AS BIGINT) * 3600 + CAST(split_part(arrival_time, ':', 2) AS BIGINT) * 60 + CAST(split_part(arrival_time, ':', 3) AS BIGINT) END AS arr_s
  FROM day_rows
), schedules AS (
  SELECT trip_id, list({'stop_id': stop_id, 'departure_time': departure_time}
                       ORDER BY seq NULLS FIRST, departure_time NULLS FIRST, stop_id NULLS FIRST) AS schedule
  FROM calls GROUP BY trip_id
)
SELECT min(trip_id) AS first_trip, list_sort(list(trip_id)) AS trip_ids, count(*) AS n_trips,
       CAST(len(schedule) AS INTEGER) AS n_calls
FROM schedules WHERE len(schedule) > 0 GROUP BY schedule HAVING count(*) >= 2
