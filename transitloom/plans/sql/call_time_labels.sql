WITH e AS (
  SELECT DISTINCT network, trip_id, type, stops FROM timetable_entries WHERE trip_id IS NOT NULL
), raw AS (
  SELECT network, trip_id, unnest(range(len(stops))) AS idx, unnest(stops) AS c FROM e
), calls AS (
  SELECT network, trip_id, CAST(idx AS INTEGER) AS call_idx, c.stop AS stop, c.time AS time,
         CASE WHEN regexp_full_match(c.time, '[0-9]{1,2}:[0-5][0-9]:[0-5][0-9]')
              THEN CAST(split_part(c.time, ':', 1) AS BIGINT) * 3600
                 + CAST(split_part(c.time, ':', 2) AS BIGINT) * 60
                 + CAST(split_part(c.time, ':', 3) AS BIGINT) END AS time_s
  FROM raw
)
SELECT network, trip_id, call_idx, time_s,
       CASE WHEN time_s IS NOT NULL THEN printf('%02d:%02d', (time_s % 86400) // 3600, (time_s % 3600) // 60) END AS label_hm,
       CASE WHEN time_s IS NOT NULL THEN printf('%02d:%02d:%02d', (time_s % 86400) // 3600, (time_s % 3600) // 60, time_s % 60) END AS label_hms
FROM calls
