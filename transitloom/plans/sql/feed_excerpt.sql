-- Kept trips, then all rows that they name, and the stations above kept stops.
WITH RECURSIVE kept AS (
    SELECT DISTINCT trip_id FROM trips
    WHERE route_id IN ('7301', '7302', '7303') OR trip_id IN (SELECT trip_id FROM stop_times WHERE stop_id IN ('600220', '600221'))
),
kept_trips AS (SELECT * FROM trips WHERE trip_id IN (FROM kept)),
kept_calls AS (SELECT * FROM stop_times WHERE trip_id IN (FROM kept)),
kept_stops AS (
    SELECT stop_id, parent_station FROM stops WHERE stop_id IN (SELECT stop_id FROM kept_calls)
    UNION
    SELECT s.stop_id, s.parent_station FROM stops AS s JOIN kept_stops AS k ON s.stop_id = k.parent_station
)
SELECT 'trips' AS tbl, trip_id AS id, count(*) AS n_rows FROM kept_trips GROUP BY ALL
UNION ALL SELECT 'stop_times', trip_id, count(*) FROM kept_calls GROUP BY ALL
UNION ALL SELECT 'stops', stop_id, count(*) FROM stops WHERE stop_id IN (SELECT stop_id FROM kept_stops) GROUP BY ALL
UNION ALL SELECT 'routes', route_id, count(*) FROM routes WHERE route_id IN (SELECT route_id FROM kept_trips) GROUP BY ALL
UNION ALL SELECT 'calendar_dates', service_id, count(*) FROM calendar_dates WHERE service_id IN (SELECT service_id FROM kept_trips) GROUP BY ALL
