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
), dwell AS (
  SELECT stop_id, dep_s - arr_s AS d FROM calls
  WHERE stop_id IS NOT NULL AND dep_s IS NOT NULL AND arr_s IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY stop_id ORDER BY d) AS r, count(*) OVER (PARTITION BY stop_id) AS n FROM dwell
)
SELECT stop_id, count(*) AS n_calls, avg(d) AS mean_dwell_s, max(d) FILTER (WHERE r = (n + 1) // 2) AS median_dwell_s,
       max(d) AS max_dwell_s, count(*) FILTER (WHERE d < 0) AS n_negative
FROM ranked GROUP BY stop_id
