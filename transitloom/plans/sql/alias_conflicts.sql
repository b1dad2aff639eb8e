SELECT network, stop_id, list_sort(list(DISTINCT stop)) AS names, min(stop) AS chosen
FROM stop_aliases
GROUP BY network, stop_id
HAVING count(DISTINCT stop) >= 2
