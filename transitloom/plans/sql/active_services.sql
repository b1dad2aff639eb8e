SELECT DISTINCT service_id
FROM calendar_dates
WHERE date = '20261216' AND service_id IS NOT NULL
