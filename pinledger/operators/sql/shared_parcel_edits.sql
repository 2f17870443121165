-- after: version_views
SELECT objectid, count(DISTINCT named_version) AS n_versions,
       count(DISTINCT CASE WHEN change = 'upsert' THEN pin END) AS n_distinct_pins,
       bool_or(change = 'delete') AS any_delete
FROM net GROUP BY objectid HAVING count(DISTINCT named_version) >= 2
