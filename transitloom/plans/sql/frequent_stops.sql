SELECT stop_id, count(*) AS n_est FROM stop_times WHERE stop_id IS NOT NULL
GROUP BY stop_id
HAVING count(*) >= 0.01 * (SELECT count(*) FROM stop_times WHERE stop_id IS NOT NULL)
