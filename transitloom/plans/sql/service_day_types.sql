-- Two dates of a route are alike if the full lists of their departures are equal.
WITH days AS (
    SELECT DISTINCT service_id, date FROM calendar_dates
    WHERE regexp_full_match(date, '[0-9]{8}') AND try_strptime(date, '%Y%m%d') IS NOT NULL AND date BETWEEN '20261201' AND '20270228'
),
made AS (
    SELECT DISTINCT route_id, service_id, trip_id, stop_id,
        split_part(departure_time, ':', 1)::BIGINT * 3600 + split_part(departure_time, ':', 2)::BIGINT * 60 + split_part(departure_time, ':', 3)::BIGINT AS dep_s
    FROM stop_times JOIN trips USING (trip_id)
    WHERE route_id IS NOT NULL AND stop_id IS NOT NULL AND regexp_full_match(departure_time, '[0-9]{1,2}:[0-5][0-9]:[0-5][0-9]')
),
departures AS (SELECT route_id, date, stop_id, dep_s, count(DISTINCT trip_id) AS n FROM made JOIN days USING (service_id) GROUP BY ALL),
timetables AS (SELECT route_id, date, list({'stop': stop_id, 's': dep_s, 'n': n} ORDER BY stop_id, dep_s) AS timetable FROM departures GROUP BY ALL)
SELECT route_id, date, min(date) OVER same AS first_date, count(*) OVER same AS n_dates
FROM timetables WINDOW same AS (PARTITION BY route_id, timetable)
