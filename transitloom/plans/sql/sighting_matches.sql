WITH seen AS (
  SELECT row_number() OVER () AS id, event_id,
         epoch_us(ts) % 86400000000 / 1e6 + CASE WHEN hour(ts) < 5 THEN 86400 ELSE 0 END AS t_s,
         abs(value) % 100 / 100 AS seen_pos
  FROM events WHERE ts IS NOT NULL AND isfinite(value)
), vehicles AS (
  SELECT row_number() OVER () AS vehicle, trip_id, stops
  FROM (SELECT DISTINCT trip_id, type, stops FROM timetable_entries WHERE network = 'bus' AND trip_id IS NOT NULL)
), raw AS (
  SELECT vehicle, trip_id, unnest(range(len(stops))) AS idx, unnest(stops) AS c FROM vehicles
), usable AS (
  SELECT vehicle, trip_id, idx, c.stop AS stop,
         CAST(split_part(c.time, ':', 1) AS BIGINT) * 3600 + CAST(split_part(c.time, ':', 2) AS BIGINT) * 60
           + CAST(split_part(c.time, ':', 3) AS BIGINT) AS s
  FROM raw WHERE regexp_full_match(c.time, '[0-9]{1,2}:[0-5][0-9]:[0-5][0-9]')
), axis AS (
  SELECT stop, position / (count(*) OVER () - 1) AS coord
  FROM (SELECT DISTINCT stop, position FROM stop_axes WHERE network = 'bus')
), segments AS (
  SELECT vehicle, trip_id, s AS from_s, lead(s) OVER w AS to_s, stop AS from_stop, lead(stop) OVER w AS to_stop,
         max(s) OVER (w ROWS UNBOUNDED PRECEDING) AS since,
         first_value(s) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS start_s,
         last_value(s) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS end_s
  FROM usable WINDOW w AS (PARTITION BY vehicle ORDER BY idx)
), lines AS (
  SELECT g.*, a.coord AS c_from, b.coord AS c_to
  FROM segments g JOIN axis a ON a.stop = g.from_stop JOIN axis b ON b.stop = g.to_stop
), met AS (
  SELECT id, trip_id, abs(c_from + (t_s - from_s) / (to_s - from_s) * (c_to - c_from) - seen_pos) AS d
  FROM seen JOIN lines ON since <= t_s AND t_s < to_s AND start_s < t_s AND t_s < end_s
), nearest AS (
  SELECT id, count(*) AS n, min({'d': CASE WHEN d < 1e-9 THEN 0 ELSE d END, 'trip_id': trip_id}) AS m FROM met GROUP BY id
)
SELECT event_id, t_s, seen_pos, coalesce(n, 0) AS n_vehicles, m.d AS dist, m.trip_id AS trip_id
FROM seen LEFT JOIN nearest USING (id)
