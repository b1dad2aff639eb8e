WITH axis AS (SELECT network, list(stop) AS stops_on FROM stop_axes GROUP BY network),
two AS (
  SELECT trip_id FROM timetable_entries WHERE trip_id IS NOT NULL
  GROUP BY trip_id HAVING count(DISTINCT network) > 1
), e AS (
  SELECT t.network, t.trip_id, t.stops, coalesce(len(t.stops), 0) AS n,
         coalesce(t.trip_id IN (SELECT trip_id FROM two), false) AS two_net,
         len(list_filter(t.stops, lambda c: NOT coalesce(list_contains(coalesce(a.stops_on, []), c.stop), false))) AS unknown,
         list_transform(t.stops, lambda c: CASE WHEN regexp_full_match(c.time, '[0-9]{1,2}:[0-5][0-9]:[0-5][0-9]')
              THEN CAST(split_part(c.time, ':', 1) AS BIGINT) * 3600
                 + CAST(split_part(c.time, ':', 2) AS BIGINT) * 60
                 + CAST(split_part(c.time, ':', 3) AS BIGINT) END) AS times
  FROM timetable_entries t LEFT JOIN axis a ON a.network = t.network
), f AS (
  SELECT *, list_filter(times, lambda x: x IS NOT NULL) AS parsed,
         len(list_filter(times, lambda x: x IS NULL)) AS bad
  FROM e
), g AS (
  SELECT *, len(list_filter(range(1, len(parsed)), lambda i: parsed[i + 1] < parsed[i])) AS back FROM f
), issues AS (
  SELECT network, trip_id, unnest([
    CASE WHEN trip_id IS NULL THEN {'issue': 'null_trip', 'call_count': 0} END,
    CASE WHEN n = 0 THEN {'issue': 'no_calls', 'call_count': 0} END,
    CASE WHEN n = 1 THEN {'issue': 'one_call', 'call_count': 0} END,
    CASE WHEN coalesce(bad, 0) > 0 THEN {'issue': 'bad_time', 'call_count': bad} END,
    CASE WHEN coalesce(unknown, 0) > 0 THEN {'issue': 'unknown_stop', 'call_count': unknown} END,
    CASE WHEN coalesce(back, 0) > 0 THEN {'issue': 'backwards', 'call_count': back} END,
    CASE WHEN two_net THEN {'issue': 'two_networks', 'call_count': 0} END
  ]) AS i FROM g
)
SELECT network, trip_id, i.issue AS issue, CAST(i.call_count AS INTEGER) AS call_count
FROM issues WHERE i IS NOT NULL
