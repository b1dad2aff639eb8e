-- An unlisted id takes the name that most listed ids of the same stop name have.
WITH listed AS (SELECT DISTINCT stop_id, stop FROM stop_aliases WHERE network = 'bus'),
named AS (SELECT stop_id, lower(trim(regexp_replace(stop_name, '\s+', ' ', 'g'))) AS name FROM stops),
votes AS (SELECT name, stop, count(DISTINCT stop_id) AS n FROM named JOIN listed USING (stop_id) GROUP BY ALL),
best AS (SELECT name, stop, n, row_number() OVER (PARTITION BY name ORDER BY n DESC, stop) AS k FROM votes)
SELECT stop_id, stop, n AS n_ids FROM named JOIN best USING (name)
WHERE k = 1 AND stop_id NOT IN (SELECT stop_id FROM listed)
