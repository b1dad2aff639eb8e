-- Each route's line of stops is the commonest pattern of its trips; calls are placed on it.
WITH active AS (
    SELECT DISTINCT trip_id, route_id FROM trips
    WHERE service_id IN (SELECT service_id FROM calendar_dates WHERE date = '20261216') AND route_id IS NOT NULL
),
named AS (
    SELECT route_id, trip_id, stop_id, departure_time, lower(trim(regexp_replace(stop_name, '\s+', ' ', 'g'))) AS stop,
        TRY_CAST(regexp_extract(stop_sequence, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) AS seq,
        CASE WHEN regexp_full_match(departure_time, '[0-9]{1,2}:[0-5][0-9]:[0-5][0-9]')
            THEN split_part(departure_time, ':', 1)::BIGINT * 3600 + split_part(departure_time, ':', 2)::BIGINT * 60 + split_part(departure_time, ':', 3)::BIGINT END AS time_s
    FROM (SELECT DISTINCT * FROM stop_times) JOIN stops USING (stop_id) JOIN active USING (trip_id)
),
calls AS (
    SELECT *, (row_number() OVER (PARTITION BY trip_id ORDER BY seq NULLS FIRST, departure_time NULLS FIRST, stop_id NULLS FIRST) - 1)::INTEGER AS call_idx
    FROM named
),
firsts AS (SELECT route_id, trip_id, stop, min(call_idx) AS k FROM calls GROUP BY ALL),
patterns AS (SELECT route_id, trip_id, list(stop ORDER BY k) AS pattern FROM firsts GROUP BY ALL),
ranked AS (
    SELECT route_id, pattern, row_number() OVER (PARTITION BY route_id ORDER BY count(*) DESC, len(pattern) DESC, pattern) AS place
    FROM patterns GROUP BY route_id, pattern
)
SELECT route_id, trip_id, call_idx, stop, time_s,
    CASE WHEN list_position(pattern, stop) > 0 THEN CASE WHEN len(pattern) = 1 THEN 0.5 ELSE (list_position(pattern, stop) - 1) / (len(pattern) - 1)::DOUBLE END END AS x,
    (time_s - 18000) / 74700::DOUBLE AS y
FROM calls JOIN ranked USING (route_id)
WHERE place = 1 AND time_s BETWEEN 18000 AND 92700
