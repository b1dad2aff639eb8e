-- A call without a time lies evenly between the nearest calls before and after it that have one.
WITH rows_once AS (SELECT DISTINCT * FROM stop_times WHERE trip_id IS NOT NULL),
typed AS (
    SELECT trip_id, stop_id, departure_time, arrival_time,
        TRY_CAST(regexp_extract(stop_sequence, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) AS seq,
        CASE WHEN regexp_full_match(departure_time, '[0-9]{1,2}:[0-5][0-9]:[0-5][0-9]') THEN departure_time
             WHEN regexp_full_match(arrival_time, '[0-9]{1,2}:[0-5][0-9]:[0-5][0-9]') THEN arrival_time END AS t
    FROM rows_once
),
calls AS (
    SELECT trip_id, stop_id,
        row_number() OVER (PARTITION BY trip_id ORDER BY seq NULLS FIRST, departure_time NULLS FIRST, stop_id NULLS FIRST, arrival_time NULLS FIRST)::INTEGER AS pos,
        split_part(t, ':', 1)::BIGINT * 3600 + split_part(t, ':', 2)::BIGINT * 60 + split_part(t, ':', 3)::BIGINT AS own
    FROM typed
),
around AS (
    SELECT *,
        last_value(CASE WHEN own IS NOT NULL THEN {'p': pos, 't': own} END IGNORE NULLS) OVER (PARTITION BY trip_id ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS a,
        first_value(CASE WHEN own IS NOT NULL THEN {'p': pos, 't': own} END IGNORE NULLS) OVER (PARTITION BY trip_id ORDER BY pos ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS b
    FROM calls
)
SELECT trip_id, pos, stop_id,
    coalesce(own, a.t + floor((b.t - a.t) * (pos - a.p) / (b.p - a.p)::DOUBLE)::BIGINT) AS time_s,
    own IS NULL AND a IS NOT NULL AND b IS NOT NULL AS estimated
FROM around
