WITH days AS (
  SELECT DISTINCT service_id, date
  FROM calendar_dates
  WHERE regexp_full_match(date, '[0-9]{8}')
    AND try_strptime(date, '%Y%m%d') IS NOT NULL
    AND date BETWEEN '20261201' AND '20270228'
)
SELECT d.date, t.route_id, count(DISTINCT t.trip_id) AS n_trips
FROM trips t JOIN days d ON t.service_id = d.service_id
WHERE t.trip_id IS NOT NULL
GROUP BY d.date, t.route_id
