WITH typed AS (
  SELECT trip_id, TRY_CAST(regexp_extract(stop_sequence, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) AS seq, stop_id, departure_time, CASE WHEN regexp_full_match(departure_time, '[0-9]{1,2}:[0-5][0-9]:[0-5][0-9]') THEN CAST(split_part(departure_time, ':', 1) AS BIGINT) * 3600 + CAST(split_part(departure_time, ':', 2) AS BIGINT) * 60 + CAST(split_part(departure_time, ':', 3) AS BIGINT) END AS dep_s
  FROM (SELECT DISTINCT * FROM stop_times WHERE trip_id IS NOT NULL)
), ordered AS (
  SELECT *, lag(dep_s) OVER (PARTITION BY trip_id ORDER BY seq NULLS FIRST, departure_time NULLS FIRST,
                                                         stop_id NULLS FIRST) AS prev_dep_s
  FROM typed WHERE dep_s IS NOT NULL
)
SELECT trip_id, seq, stop_id, dep_s, prev_dep_s FROM ordered WHERE dep_s < prev_dep_s
