-- after: version_views
, counts AS (
  SELECT named_version,
         count(*) FILTER (WHERE change = 'upsert' AND objectid IN (SELECT objectid FROM parcels)) AS n_updates,
         count(*) FILTER (WHERE change = 'upsert' AND objectid NOT IN (SELECT objectid FROM parcels)) AS n_inserts,
         count(*) FILTER (WHERE change = 'delete') AS n_deletes
  FROM net GROUP BY named_version),
last AS (
  SELECT named_version, max(edited_at) AS last_edited_at FROM (
    SELECT named_version, edited_at FROM parcel_adds UNION ALL SELECT named_version, edited_at FROM parcel_deletes)
  GROUP BY named_version)
SELECT v.named_version, coalesce(c.n_updates, 0) AS n_updates, coalesce(c.n_inserts, 0) AS n_inserts,
       coalesce(c.n_deletes, 0) AS n_deletes, l.last_edited_at
FROM versions v LEFT JOIN counts c USING (named_version) LEFT JOIN last l USING (named_version)
