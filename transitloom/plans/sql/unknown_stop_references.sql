SELECT stop_id, count(*) AS n_rows, count(DISTINCT trip_id) AS n_trips
FROM stop_times
WHERE stop_id IS NOT NULL AND stop_id NOT IN (SELECT stop_id FROM stops)
GROUP BY stop_id
