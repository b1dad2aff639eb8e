WITH raw AS (
  SELECT network, trip_id, type, unnest(range(len(stops))) AS idx, unnest(stops) AS c FROM timetable_entries
)
SELECT network, trip_id, type, CAST(idx AS INTEGER) AS call_idx, c.stop AS stop, c.time AS time FROM raw
