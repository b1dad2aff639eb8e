WITH active AS (
  SELECT DISTINCT trip_id, route_id FROM trips
  WHERE route_id IS NOT NULL
    AND service_id IN (SELECT service_id FROM calendar_dates WHERE date = '20261216')
), calls AS (
  SELECT a.route_id, s.trip_id, s.stop_id,
         CASE WHEN regexp_full_match(departure_time, '[0-9]{1,2}:[0-5][0-9]:[0-5][0-9]') THEN CAST(split_part(departure_time, ':', 1) AS BIGINT) * 3600
              + CAST(split_part(departure_time, ':', 2) AS BIGINT) * 60 + CAST(split_part(departure_time, ':', 3) AS BIGINT) END AS dep_s
  FROM stop_times s JOIN active a ON a.trip_id = s.trip_id WHERE s.stop_id IS NOT NULL
), stops AS (
  SELECT route_id, stop_id, count(DISTINCT trip_id) AS n FROM calls WHERE dep_s IS NOT NULL GROUP BY ALL
), busiest AS (
  SELECT route_id, stop_id FROM stops
  QUALIFY row_number() OVER (PARTITION BY route_id ORDER BY n DESC, stop_id) = 1
)
SELECT route_id, CAST(dep_s // 3600 AS INTEGER) AS hour, stop_id, count(DISTINCT trip_id) AS n_trips
FROM calls JOIN busiest USING (route_id, stop_id) WHERE dep_s IS NOT NULL
GROUP BY ALL
