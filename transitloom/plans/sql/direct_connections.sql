WITH chosen AS (
  SELECT DISTINCT trip_id, route_id FROM trips
  WHERE trip_id IS NOT NULL
    AND service_id IN (SELECT service_id FROM calendar_dates WHERE date = '20261216')
), names AS (
  SELECT stop_id, min(stop) AS stop FROM stop_aliases WHERE network = 'bus' GROUP BY stop_id
), calls AS (
  SELECT s.trip_id, TRY_CAST(regexp_extract(s.stop_sequence, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) AS seq, s.stop_id, s.departure_time, n.stop
  FROM stop_times s JOIN chosen c ON s.trip_id = c.trip_id JOIN names n ON s.stop_id = n.stop_id
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY seq NULLS FIRST, departure_time NULLS FIRST,
                                                        stop_id NULLS FIRST) AS r,
         CASE WHEN regexp_full_match(departure_time, '[0-9]{1,2}:[0-5][0-9]:[0-5][0-9]')
              THEN CAST(split_part(departure_time, ':', 1) AS BIGINT) * 3600
                 + CAST(split_part(departure_time, ':', 2) AS BIGINT) * 60
                 + CAST(split_part(departure_time, ':', 3) AS BIGINT) END AS t
  FROM calls
)
SELECT a.stop AS from_stop, b.stop AS to_stop, count(DISTINCT a.trip_id) AS n_trips, min(b.t - a.t) AS min_ride_s
FROM ranked a JOIN ranked b ON a.trip_id = b.trip_id AND b.r > a.r
WHERE a.stop IS DISTINCT FROM b.stop AND a.t IS NOT NULL AND b.t IS NOT NULL AND b.t >= a.t
GROUP BY 1, 2
