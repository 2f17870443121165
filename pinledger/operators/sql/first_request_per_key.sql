WITH r AS (
  SELECT DISTINCT request_id, requested_at, replace(username, '.', '_') AS named_version,
         coalesce(addr_std, '') AS addr_std, coalesce(mapreg, '') AS mapreg
  FROM requests
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY named_version, addr_std, mapreg ORDER BY requested_at, request_id) AS rn,
         count(*) OVER (PARTITION BY named_version, addr_std, mapreg) AS n_requests
  FROM r
)
SELECT named_version, addr_std, mapreg, request_id, requested_at, n_requests FROM ranked WHERE rn = 1
