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
), usable AS (
  SELECT * FROM calls WHERE time_s IS NOT NULL
), spans AS (
  SELECT network, trip_id, arg_min(time_s, call_idx) AS start_s, arg_max(time_s, call_idx) AS end_s,
         arg_min(stop, call_idx) AS origin, CAST(count(*) AS INTEGER) AS n_calls
  FROM usable GROUP BY network, trip_id
), segs AS (
  SELECT * FROM (
    SELECT network, trip_id, call_idx, stop AS from_stop,
           lead(stop) OVER w AS to_stop, time_s AS from_s, lead(time_s) OVER w AS to_s,
           max(time_s) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS valid_from_s,
           lead(call_idx) OVER w AS next_idx
    FROM usable WINDOW w AS (PARTITION BY network, trip_id ORDER BY call_idx))
  WHERE next_idx IS NOT NULL
), instants AS (
  SELECT CAST(t AS BIGINT) AS t_s FROM generate_series(18000, 92700, 600) g(t)
), underway AS (
  SELECT s.network, s.trip_id, i.t_s, s.start_s, s.end_s, s.origin
  FROM spans s JOIN instants i ON s.start_s < i.t_s AND i.t_s < s.end_s
), chosen AS (
  SELECT u.network, u.trip_id, u.t_s, u.origin,
         arg_min(g.call_idx, g.call_idx) AS call_idx, arg_min(g.from_stop, g.call_idx) AS from_stop,
         arg_min(g.to_stop, g.call_idx) AS to_stop, arg_min(g.from_s, g.call_idx) AS from_s,
         arg_min(g.to_s, g.call_idx) AS to_s
  FROM underway u JOIN segs g ON u.network = g.network AND u.trip_id = g.trip_id AND g.to_s > u.t_s
  GROUP BY u.network, u.trip_id, u.t_s, u.origin
)
SELECT network, trip_id, t_s, call_idx, from_stop, to_stop, from_s, to_s FROM chosen
