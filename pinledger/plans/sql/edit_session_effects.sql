-- after: version_views
, sessions AS (
  SELECT DISTINCT r.named_version, r.state_id, v.parent_version
  FROM all_rows r JOIN versions v USING (named_version) WHERE r.named_version <> 'DEFAULT'),
own AS (
  SELECT s.named_version, s.state_id, r.objectid, max(r.state_id) AS latest
  FROM sessions s JOIN all_rows r ON r.named_version = s.named_version AND r.state_id <= s.state_id
  GROUP BY s.named_version, s.state_id, r.objectid),
seen AS (
  SELECT s.named_version, s.state_id, p.pin, p.status
  FROM sessions s JOIN views p ON p.named_version = s.parent_version
  WHERE NOT EXISTS (SELECT 1 FROM own o WHERE o.named_version = s.named_version AND o.state_id = s.state_id
                    AND o.objectid = p.objectid)
  UNION ALL
  SELECT o.named_version, o.state_id, a.pin, a.status
  FROM own o JOIN parcel_adds a ON a.named_version = o.named_version AND a.objectid = o.objectid AND a.state_id = o.latest
  UNION ALL
  SELECT v.named_version, NULL, p.pin, p.status FROM versions v JOIN views p ON p.named_version = v.parent_version),
by_pin AS (
  SELECT named_version, state_id, pin, count(*) AS n FROM seen WHERE status IN (1, 3) GROUP BY named_version, state_id, pin),
counts AS (
  SELECT k.named_version, k.state_id, coalesce(sum(n) FILTER (pin IS NULL), 0) AS n_missing,
         count(*) FILTER (pin IS NOT NULL AND n > 1) AS n_duplicates
  FROM (SELECT named_version, state_id FROM sessions UNION ALL SELECT named_version, NULL FROM versions) k
  LEFT JOIN by_pin b ON b.named_version = k.named_version AND b.state_id IS NOT DISTINCT FROM k.state_id
  GROUP BY k.named_version, k.state_id),
changes AS (
  SELECT *, n_missing - lag(n_missing) OVER w AS missing_change, n_duplicates - lag(n_duplicates) OVER w AS duplicates_change
  FROM counts WINDOW w AS (PARTITION BY named_version ORDER BY state_id NULLS FIRST))
SELECT c.named_version, c.state_id,
       (SELECT count(DISTINCT objectid) FROM all_rows r WHERE r.named_version = c.named_version AND r.state_id = c.state_id)
         AS n_edited,
       CAST(n_missing AS BIGINT) AS n_missing, n_duplicates, CAST(missing_change AS BIGINT) AS missing_change,
       duplicates_change
FROM changes c WHERE state_id IS NOT NULL
