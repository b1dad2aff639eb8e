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
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY seq NULLS FIRST, departure_time NULLS FIRST, stop_id NULLS FIRST) AS r,
         count(*) OVER (PARTITION BY trip_id) AS n
  FROM calls WHERE dep_s IS NOT NULL
), durations AS (
  SELECT k.trip_id, a.route_id, max(dep_s) FILTER (WHERE r = 1) AS start_s, max(dep_s) FILTER (WHERE r = n) AS end_s,
         CAST(max(n) AS INTEGER) AS n_calls
  FROM ranked k JOIN active a ON a.trip_id = k.trip_id GROUP BY k.trip_id, a.route_id
), blocks AS (
  SELECT DISTINCT trip_id, block_id FROM trips WHERE block_id IS NOT NULL
), duties AS (
  SELECT b.block_id, d.trip_id, d.start_s, d.end_s FROM durations d JOIN blocks b ON b.trip_id = d.trip_id
)
SELECT block_id, trip_id,
       CAST(row_number() OVER (PARTITION BY block_id ORDER BY start_s, trip_id) AS INTEGER) AS duty_pos,
       start_s, end_s,
       start_s - lag(end_s) OVER (PARTITION BY block_id ORDER BY start_s, trip_id) AS layover_s
FROM duties
