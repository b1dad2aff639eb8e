WITH checked AS (
  SELECT s.*,
         s.trip_id IS NULL AS null_trip,
         s.trip_id IS NULL OR s.trip_id NOT IN (SELECT trip_id FROM trips WHERE trip_id IS NOT NULL) AS unknown_trip,
         s.stop_id IS NULL AS null_stop,
         s.stop_id IS NULL OR s.stop_id NOT IN (SELECT stop_id FROM stops WHERE stop_id IS NOT NULL) AS unknown_stop,
         TRY_CAST(regexp_extract(stop_sequence, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) IS NULL AS bad_sequence,
         s.departure_time IS NOT NULL AND (CASE WHEN regexp_full_match(departure_time, '[0-9]{1,2}:[0-5][0-9]:[0-5][0-9]') THEN CAST(split_part(departure_time, ':', 1) AS BIGINT) * 3600 + CAST(split_part(departure_time, ':', 2) AS BIGINT) * 60 + CAST(split_part(departure_time, ':', 3) AS BIGINT) END) IS NULL AS bad_time
  FROM stop_times s
), st AS (
  SELECT 'stop_times' AS tbl, r.rule, CAST(r.n AS BIGINT) AS n_rows FROM (
    SELECT unnest([
      {'rule': 'null_trip', 'n': count(*) FILTER (WHERE null_trip)},
      {'rule': 'unknown_trip', 'n': count(*) FILTER (WHERE unknown_trip)},
      {'rule': 'null_stop', 'n': count(*) FILTER (WHERE null_stop)},
      {'rule': 'unknown_stop', 'n': count(*) FILTER (WHERE unknown_stop)},
      {'rule': 'bad_sequence', 'n': count(*) FILTER (WHERE bad_sequence)},
      {'rule': 'bad_time', 'n': count(*) FILTER (WHERE bad_time)},
      {'rule': 'repeated_row', 'n': count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM stop_times))}
    ]) AS r FROM checked)
), tr AS (
  SELECT 'trips' AS tbl, r.rule, CAST(r.n AS BIGINT) AS n_rows FROM (
    SELECT unnest([
      {'rule': 'repeated_row', 'n': count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM trips))},
      {'rule': 'null_route', 'n': count(*) FILTER (WHERE route_id IS NULL)},
      {'rule': 'null_service', 'n': count(*) FILTER (WHERE service_id IS NULL)},
      {'rule': 'unknown_service', 'n': count(*) FILTER (WHERE service_id IS NOT NULL
          AND service_id NOT IN (SELECT service_id FROM calendar_dates WHERE service_id IS NOT NULL))}
    ]) AS r FROM trips)
), cal AS (
  SELECT 'calendar_dates' AS tbl, r.rule, CAST(r.n AS BIGINT) AS n_rows FROM (
    SELECT unnest([
      {'rule': 'bad_date', 'n': count(*) FILTER (WHERE NOT coalesce(regexp_full_match(date, '[0-9]{8}') AND try_strptime(date, '%Y%m%d') IS NOT NULL, false))},
      {'rule': 'outside_period', 'n': count(*) FILTER (WHERE coalesce(regexp_full_match(date, '[0-9]{8}') AND try_strptime(date, '%Y%m%d') IS NOT NULL, false)
          AND (date < '20261201' OR date > '20270228'))},
      {'rule': 'repeated_row', 'n': count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM calendar_dates))}
    ]) AS r FROM calendar_dates)
), multi AS (
  SELECT network, stop_id FROM stop_aliases GROUP BY network, stop_id HAVING count(DISTINCT stop) > 1
), al AS (
  SELECT 'stop_aliases' AS tbl, r.rule, CAST(r.n AS BIGINT) AS n_rows FROM (
    SELECT unnest([
      {'rule': 'repeated_row', 'n': count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM stop_aliases))},
      {'rule': 'multi_name_id', 'n': count(*) FILTER (WHERE (network, stop_id) IN (SELECT (network, stop_id) FROM multi))}
    ]) AS r FROM stop_aliases)
)
SELECT * FROM st UNION ALL SELECT * FROM tr UNION ALL SELECT * FROM cal UNION ALL SELECT * FROM al
