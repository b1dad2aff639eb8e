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
), segs AS (
  SELECT * FROM (
    SELECT trip_id, stop_id AS from_stop_id, lead(stop_id) OVER w AS to_stop_id,
           lead(dep_s) OVER w - dep_s AS run_s
    FROM calls WHERE stop_id IS NOT NULL AND dep_s IS NOT NULL
    WINDOW w AS (PARTITION BY trip_id ORDER BY seq NULLS FIRST, departure_time NULLS FIRST, stop_id NULLS FIRST))
  WHERE run_s IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY from_stop_id, to_stop_id ORDER BY run_s) AS r,
         count(*) OVER (PARTITION BY from_stop_id, to_stop_id) AS n
  FROM segs
)
SELECT from_stop_id, to_stop_id, count(*) AS n, min(run_s) AS min_s, max(run_s) AS max_s,
       avg(run_s) AS mean_s, max(run_s) FILTER (WHERE r = (n + 1) // 2) AS median_s
FROM ranked GROUP BY from_stop_id, to_stop_id
