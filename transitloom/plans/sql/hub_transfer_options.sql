WITH active AS (
  SELECT DISTINCT trip_id, route_id FROM trips
  WHERE trip_id IS NOT NULL
    AND service_id IN (SELECT service_id FROM calendar_dates WHERE date = '20261216')
), day_rows AS (
  SELECT DISTINCT * FROM stop_times WHERE trip_id IN (SELECT trip_id FROM active)
), calls AS (
  SELECT s.trip_id, TRY_CAST(regexp_extract(s.stop_sequence, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) AS seq, s.stop_id, s.departure_time,
         CASE WHEN regexp_full_match(departure_time, '[0-9]{1,2}:[0-5][0-9]:[0-5][0-9]')
              THEN CAST(split_part(departure_time, ':', 1) AS BIGINT) * 3600
                 + CAST(split_part(departure_time, ':', 2) AS BIGINT) * 60
                 + CAST(split_part(departure_time, ':', 3) AS BIGINT) END AS dep_s,
         CASE WHEN regexp_full_match(arrival_time, '[0-9]{1,2}:[0-5][0-9]:[0-5][0-9]')
              THEN CAST(split_part(arrival_time, ':', 1) AS BIGINT) * 3600
                 + CAST(split_part(arrival_time, ':', 2) AS BIGINT) * 60
                 + CAST(split_part(arrival_time, ':', 3) AS BIGINT) END AS arr_s
  FROM day_rows s
), positioned AS (
  SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY seq NULLS FIRST, departure_time NULLS FIRST,
                                                        stop_id NULLS FIRST) AS pos,
         count(*) OVER (PARTITION BY trip_id) AS n
  FROM calls
), hub AS (
  SELECT * FROM positioned
  WHERE stop_id IN (SELECT stop_id FROM stop_aliases WHERE network = 'bus' AND stop = 'Velmor')
), arrivals AS (
  SELECT trip_id, coalesce(arr_s, dep_s) AS a FROM hub WHERE pos > 1 AND coalesce(arr_s, dep_s) IS NOT NULL
), departures AS (
  SELECT trip_id, dep_s FROM hub WHERE pos < n AND dep_s IS NOT NULL
)
SELECT x.trip_id, x.a AS arr_s,
       (SELECT count(*) FROM departures d WHERE d.trip_id <> x.trip_id AND d.dep_s - x.a BETWEEN 120 AND 600) AS n_out,
       (SELECT min(d.dep_s) FROM departures d WHERE d.trip_id <> x.trip_id AND d.dep_s - x.a BETWEEN 120 AND 600) AS first_out_s
FROM arrivals x
