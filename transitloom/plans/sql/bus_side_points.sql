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
), slots AS (SELECT DISTINCT stop, side, slot FROM diagram_slots),
bus AS (
  SELECT c.*, s.side FROM calls c, (VALUES ('A'), ('B')) s(side) WHERE c.network = 'bus'
), bus_points AS (
  SELECT b.*, coalesce(
           (SELECT min(slot) FROM slots d WHERE d.stop = b.stop AND d.side = b.side),
           (SELECT min(slot) FROM slots d WHERE d.stop = b.stop AND d.side IS NULL)) AS slot
  FROM bus b
)
SELECT trip_id, call_idx, stop, side, slot FROM bus_points
