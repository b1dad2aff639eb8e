WITH axis AS (SELECT network, list(stop) AS stops_on FROM stop_axes GROUP BY network)
SELECT t.trip_id, t.network,
       CASE WHEN t.trip_id IS NULL THEN 'null_trip'
            WHEN coalesce(len(t.stops), 0) = 0 THEN 'no_calls'
            WHEN len(list_filter(t.stops, lambda c: NOT coalesce(regexp_full_match(c.time, '[0-9]{1,2}:[0-5][0-9]:[0-5][0-9]'), false))) > 0
              THEN 'bad_time'
            WHEN len(list_filter(t.stops, lambda c: NOT coalesce(list_contains(coalesce(a.stops_on, []), c.stop), false))) > 0
              THEN 'unknown_stop' END AS reason
FROM timetable_entries t LEFT JOIN axis a ON a.network = t.network
