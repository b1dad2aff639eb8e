-- Every pair of a train and a bus with a change of at least two minutes at Velmor; each train's shortest journey counts.
WITH sequences AS (
    SELECT s.trip_id, s.stop_id, s.departure_time, a.network, a.stop,
        TRY_CAST(regexp_extract(s.stop_sequence, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) AS seq
    FROM stop_times AS s JOIN (SELECT network, stop_id, min(stop) AS stop FROM stop_aliases GROUP BY ALL) AS a USING (stop_id)
),
active AS (
    SELECT DISTINCT trip_id, route_id FROM trips
    WHERE service_id IN (SELECT service_id FROM calendar_dates WHERE date = '20261216')
),
calls AS (
    SELECT q.network, q.trip_id, q.stop,
        row_number() OVER (PARTITION BY q.network, q.trip_id ORDER BY seq NULLS FIRST, departure_time NULLS FIRST, stop_id NULLS FIRST) AS pos,
        CASE WHEN regexp_full_match(departure_time, '[0-9]{1,2}:[0-5][0-9]:[0-5][0-9]')
            THEN split_part(departure_time, ':', 1)::BIGINT * 3600 + split_part(departure_time, ':', 2)::BIGINT * 60 + split_part(departure_time, ':', 3)::BIGINT END AS t
    FROM sequences AS q JOIN active USING (trip_id)
    WHERE q.network = 'bus' AND route_id IN ('7301', '7302', '7303')
        OR q.network = 'train' AND trip_id IN (SELECT trip_id FROM stop_times WHERE stop_id IN ('600220', '600221'))
),
rides AS (
    SELECT a.network, a.trip_id, a.stop AS from_stop, b.stop AS to_stop, a.t AS left_s, b.t AS reached_s
    FROM calls AS a JOIN calls AS b ON a.network = b.network AND a.trip_id = b.trip_id AND a.pos < b.pos AND a.t <= b.t
),
trains AS (SELECT DISTINCT * FROM rides WHERE network = 'train' AND to_stop = 'Velmor' AND from_stop <> 'Velmor'),
buses AS (SELECT DISTINCT to_stop, left_s, reached_s FROM rides WHERE network = 'bus' AND from_stop = 'Velmor' AND to_stop <> 'Velmor'),
journeys AS (
    SELECT t.trip_id, t.from_stop, b.to_stop, min(b.reached_s - t.left_s) AS s
    FROM trains AS t JOIN buses AS b ON b.left_s >= t.reached_s + 120
    GROUP BY ALL
)
SELECT from_stop, to_stop, count(*) AS n_trains, min(s) AS min_s, avg(s) AS mean_s FROM journeys GROUP BY ALL
