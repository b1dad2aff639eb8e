-- Pairs of stops at most 500 m apart along a great circle; a degree of latitude is 111 km.
WITH located AS (
    SELECT stop_id, radians(TRY_CAST(stop_lat AS DOUBLE)) AS lat, radians(TRY_CAST(stop_lon AS DOUBLE)) AS lon
    FROM stops
    WHERE location_type IS DISTINCT FROM '1'
        AND regexp_full_match(stop_lat, '\s*[+-]?(\d+\.?\d*|\.\d+)\s*') AND regexp_full_match(stop_lon, '\s*[+-]?(\d+\.?\d*|\.\d+)\s*')
),
pairs AS (
    SELECT a.stop_id AS from_stop_id, b.stop_id AS to_stop_id,
        2 * 6371000 * asin(sqrt(pow(sin((a.lat - b.lat) / 2), 2) + cos(a.lat) * cos(b.lat) * pow(sin((a.lon - b.lon) / 2), 2))) AS dist_m
    FROM located AS a JOIN located AS b ON a.stop_id < b.stop_id AND abs(a.lat - b.lat) < 0.0001
)
SELECT * FROM pairs WHERE dist_m <= 500
