WITH g AS (
  SELECT service_id, date, exception_type, count(*) AS n_rows,
         coalesce(regexp_full_match(date, '[0-9]{8}') AND try_strptime(date, '%Y%m%d') IS NOT NULL, false) AS valid
  FROM calendar_dates GROUP BY ALL
), f AS (
  SELECT service_id, date, exception_type, NOT valid AS bad_date,
         valid AND (date < '20261201' OR date > '20270228') AS outside_period,
         NOT coalesce(exception_type IN ('1', '2'), false) AS bad_type,
         n_rows > 1 AS repeated, n_rows
  FROM g
)
SELECT * FROM f WHERE bad_date OR outside_period OR bad_type OR repeated
