SELECT coalesce(type, network) AS grp, count(*) AS n_entries,
       CAST(sum(coalesce(len(stops), 0)) AS BIGINT) AS n_calls
FROM timetable_entries WHERE trip_id IS NOT NULL
GROUP BY 1
