SELECT network, lower(trim(regexp_replace(stop, '\s+', ' ', 'g'))) AS norm,
       list_sort(list(DISTINCT stop)) AS variants, count(DISTINCT stop_id) AS n_ids
FROM stop_aliases
GROUP BY 1, 2
HAVING count(DISTINCT stop) >= 2
