WITH chosen AS (
  SELECT DISTINCT trip_id FROM trips
  WHERE trip_id IS NOT NULL
    AND service_id IN (SELECT service_id FROM calendar_dates WHERE date = '20261216')
), names AS (
  SELECT network, stop_id, min(stop) AS stop FROM stop_aliases WHERE network IN ('bus', 'train') GROUP BY network, stop_id
), calls AS (
  SELECT n.network, s.trip_id, n.stop, s.stop_id, s.departure_time,
         TRY_CAST(regexp_extract(s.stop_sequence, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) AS seq,
         CAST(split_part(s.departure_time, ':', 1) AS BIGINT) * 3600
           + CAST(split_part(s.departure_time, ':', 2) AS BIGINT) * 60
           + CAST(split_part(s.departure_time, ':', 3) AS BIGINT) AS t
  FROM stop_times s JOIN chosen c ON s.trip_id = c.trip_id JOIN names n ON s.stop_id = n.stop_id
  WHERE regexp_full_match(s.departure_time, '[0-9]{1,2}:[0-5][0-9]:[0-5][0-9]')
), hops AS (
  SELECT network, stop AS x, t AS s, lead(stop) OVER w AS y, lead(t) OVER w AS e
  FROM calls
  WINDOW w AS (PARTITION BY network, trip_id ORDER BY seq NULLS FIRST, departure_time, stop_id)
), runs AS (
  SELECT network, least(x, y) AS stop_a, greatest(x, y) AS stop_b, x < y AS ahead, s, e, row_number() OVER () AS id
  FROM hops WHERE x <> y AND e >= s
), pairs AS (
  SELECT p.network, p.stop_a, p.stop_b,
         count(*) FILTER (p.ahead AND NOT q.ahead AND p.s < q.e AND q.s < p.e) AS n_meets,
         count(*) FILTER (p.ahead = q.ahead AND p.s > q.s AND p.e < q.e) AS n_overtakes
  FROM runs p JOIN runs q USING (network, stop_a, stop_b)
  GROUP BY ALL
)
SELECT network, stop_a, stop_b, n_runs, n_meets, n_overtakes
FROM (SELECT network, stop_a, stop_b, count(*) AS n_runs FROM runs GROUP BY ALL) JOIN pairs USING (network, stop_a, stop_b)
