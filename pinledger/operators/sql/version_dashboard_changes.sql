-- after: version_views
, counts AS (
  SELECT named_version, 'duplicate_pins' AS report, pin, CAST(NULL AS VARCHAR) AS addr_std,
         CAST(NULL AS VARCHAR) AS mapreg, count(*) AS n
  FROM views WHERE status IN (1, 3) AND pin IS NOT NULL GROUP BY named_version, pin HAVING count(*) > 1
  UNION ALL
  SELECT named_version, 'missing_pins', CAST(NULL AS BIGINT), addr_std, mapreg, count(*)
  FROM views WHERE status IN (1, 3) AND pin IS NULL GROUP BY named_version, addr_std, mapreg),
sides AS (
  SELECT v.named_version, c.report, c.pin, c.addr_std, c.mapreg, 0 AS parent_n, c.n
  FROM versions v JOIN counts c USING (named_version) WHERE v.parent_version IS NOT NULL
  UNION ALL
  SELECT v.named_version, c.report, c.pin, c.addr_std, c.mapreg, c.n, 0
  FROM versions v JOIN counts c ON c.named_version = v.parent_version)
SELECT named_version, report, pin, addr_std, mapreg, CAST(sum(parent_n) AS BIGINT) AS parent_n, CAST(sum(n) AS BIGINT) AS n
FROM sides GROUP BY ALL HAVING sum(parent_n) <> sum(n)
