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
), axis AS (
  SELECT network, stop,
         CASE WHEN count(*) OVER (PARTITION BY network) = 1 THEN 0.5
              ELSE position / (count(*) OVER (PARTITION BY network) - 1) END AS coord
  FROM (SELECT DISTINCT network, stop, position FROM stop_axes)
)
SELECT c.network, c.trip_id, c.call_idx, c.stop, a.coord
FROM calls c LEFT JOIN axis a ON a.network = c.network AND a.stop = c.stop
