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
), routed AS (
  SELECT a.route_id, c.stop_id, c.trip_id, c.dep_s FROM calls c JOIN active a ON a.trip_id = c.trip_id
  WHERE c.dep_s IS NOT NULL AND c.stop_id IS NOT NULL AND a.route_id IS NOT NULL
), g AS (
  SELECT *, lag(dep_s) OVER (PARTITION BY route_id, stop_id ORDER BY dep_s, trip_id) AS prev FROM routed
)
SELECT route_id, stop_id, trip_id, dep_s, dep_s - prev AS gap_s FROM g WHERE prev IS NOT NULL
