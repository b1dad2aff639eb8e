WITH ids AS (SELECT DISTINCT network, stop, stop_id FROM stop_aliases),
located AS (
  SELECT stop_id, TRY_CAST(stop_lat AS DOUBLE) AS lat, TRY_CAST(stop_lon AS DOUBLE) AS lon FROM stops
  WHERE TRY_CAST(stop_lat AS DOUBLE) IS NOT NULL AND TRY_CAST(stop_lon AS DOUBLE) IS NOT NULL
)
SELECT i.network, i.stop, count(*) AS n_ids, count(l.lat) AS n_located, avg(l.lat) AS lat, avg(l.lon) AS lon
FROM ids i LEFT JOIN located l ON i.stop_id = l.stop_id
GROUP BY i.network, i.stop
