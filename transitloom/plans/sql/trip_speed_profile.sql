WITH calls AS (
  SELECT trip_id, stop_id, departure_time, arrival_time, shape_dist_traveled,
         TRY_CAST(regexp_extract(stop_sequence, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) AS seq,
         CASE WHEN regexp_full_match(departure_time, '[0-9]{1,2}:[0-5][0-9]:[0-5][0-9]') THEN CAST(split_part(departure_time, ':', 1) AS BIGINT) * 3600
              + CAST(split_part(departure_time, ':', 2) AS BIGINT) * 60 + CAST(split_part(departure_time, ':', 3) AS BIGINT) END AS dep_s,
         CASE WHEN regexp_full_match(arrival_time, '[0-9]{1,2}:[0-5][0-9]:[0-5][0-9]') THEN CAST(split_part(arrival_time, ':', 1) AS BIGINT) * 3600
              + CAST(split_part(arrival_time, ':', 2) AS BIGINT) * 60 + CAST(split_part(arrival_time, ':', 3) AS BIGINT) END AS arr_s,
         CASE WHEN regexp_full_match(shape_dist_traveled, '[0-9]+([.][0-9]+)?') THEN CAST(shape_dist_traveled AS DOUBLE) END AS dist
  FROM (SELECT DISTINCT * FROM stop_times WHERE trip_id IS NOT NULL)
), segments AS (
  SELECT trip_id, CAST(row_number() OVER w AS INTEGER) AS leg, stop_id AS from_stop_id, lead(stop_id) OVER w AS to_stop_id,
         lead(dist) OVER w - dist AS dist_m, lead(coalesce(arr_s, dep_s)) OVER w - dep_s AS run_s
  FROM calls WHERE dep_s IS NOT NULL AND dist IS NOT NULL
  WINDOW w AS (PARTITION BY trip_id ORDER BY seq NULLS FIRST, departure_time NULLS FIRST, stop_id NULLS FIRST,
               arrival_time NULLS FIRST, shape_dist_traveled NULLS FIRST)
), timed AS (
  SELECT *, CASE WHEN run_s > 0 THEN dist_m / run_s END AS speed_ms FROM segments WHERE run_s IS NOT NULL
)
SELECT *, dist_m < 0 OR run_s < 0 OR (run_s = 0 AND dist_m > 0) OR coalesce(speed_ms > 50, false) AS impossible
FROM timed
