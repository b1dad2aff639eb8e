SELECT stop_id, count(*) AS n_rows FROM stop_times WHERE stop_id IS NOT NULL GROUP BY stop_id
