SELECT trip_id, type, CAST(coalesce(len(stops), 0) AS INTEGER) AS n_calls
FROM timetable_entries
WHERE network = 'bus' AND type IN ('line40', 'line60', 'line80')
