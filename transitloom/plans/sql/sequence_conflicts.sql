WITH typed AS (
  SELECT trip_id, TRY_CAST(regexp_extract(stop_sequence, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) AS seq, stop_id, departure_time FROM stop_times
)
SELECT trip_id, seq, count(*) AS n_rows,
       coalesce(list_sort(list(DISTINCT stop_id) FILTER (WHERE stop_id IS NOT NULL)), []) AS stop_ids
FROM typed WHERE trip_id IS NOT NULL AND seq IS NOT NULL
GROUP BY trip_id, seq
HAVING count(DISTINCT (stop_id, departure_time)) > 1
