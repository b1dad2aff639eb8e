WITH days AS (
  SELECT DISTINCT t.trip_id, t.route_id, c.date
  FROM trips t JOIN calendar_dates c ON t.service_id = c.service_id
  WHERE c.date IN ('20261216', '20261219') AND t.trip_id IS NOT NULL
), calls AS (
  SELECT trip_id, stop_id,
         CASE WHEN regexp_full_match(departure_time, '[0-9]{1,2}:[0-5][0-9]:[0-5][0-9]') THEN CAST(split_part(departure_time, ':', 1) AS BIGINT) * 3600
              + CAST(split_part(departure_time, ':', 2) AS BIGINT) * 60 + CAST(split_part(departure_time, ':', 3) AS BIGINT) END AS dep_s
  FROM stop_times WHERE stop_id IS NOT NULL
)
SELECT route_id, stop_id, dep_s,
       count(DISTINCT trip_id) FILTER (WHERE date = '20261216') AS n_before,
       count(DISTINCT trip_id) FILTER (WHERE date = '20261219') AS n_after
FROM calls JOIN days USING (trip_id) WHERE dep_s IS NOT NULL
GROUP BY ALL HAVING n_before <> n_after
