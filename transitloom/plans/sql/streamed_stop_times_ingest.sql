SELECT trip_id,
       TRY_CAST(regexp_extract(stop_sequence, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) AS seq,
       stop_id,
       CASE WHEN regexp_full_match(departure_time, '[0-9]{1,2}:[0-5][0-9]:[0-5][0-9]')
            THEN CAST(split_part(departure_time, ':', 1) AS BIGINT) * 3600
               + CAST(split_part(departure_time, ':', 2) AS BIGINT) * 60
               + CAST(split_part(departure_time, ':', 3) AS BIGINT) END AS dep_s,
       CASE WHEN regexp_full_match(arrival_time, '[0-9]{1,2}:[0-5][0-9]:[0-5][0-9]')
            THEN CAST(split_part(arrival_time, ':', 1) AS BIGINT) * 3600
               + CAST(split_part(arrival_time, ':', 2) AS BIGINT) * 60
               + CAST(split_part(arrival_time, ':', 3) AS BIGINT) END AS arr_s,
       regexp_full_match(coalesce(departure_time, ''), '[0-9]{1,2}:[0-5][0-9]:[0-5][0-9]') AS dep_valid
FROM stop_times
