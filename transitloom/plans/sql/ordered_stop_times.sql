WITH chosen AS (
  SELECT DISTINCT trip_id FROM trips
  WHERE route_id IN ('7301', '7302', '7303')
    AND service_id IN (SELECT service_id FROM calendar_dates WHERE date = '20261216')
), calls AS (
  SELECT s.trip_id,
         TRY_CAST(regexp_extract(s.stop_sequence, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) AS seq,
         s.stop_id, s.departure_time
  FROM stop_times s JOIN chosen c ON s.trip_id = c.trip_id
)
SELECT trip_id,
       CAST(row_number() OVER (PARTITION BY trip_id ORDER BY seq NULLS FIRST,
                               departure_time NULLS FIRST, stop_id NULLS FIRST) AS INTEGER) AS pos,
       seq, stop_id, departure_time
FROM calls
