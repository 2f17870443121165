-- after: version_views
, imgs AS (SELECT * FROM net WHERE change = 'upsert' AND status IN (1, 3) AND pin IS NOT NULL)
SELECT 'pin_to_many_parcels' AS kind, pin AS conflict_key, count(DISTINCT named_version) AS n_versions
FROM imgs GROUP BY pin HAVING count(DISTINCT objectid) >= 2 AND count(DISTINCT named_version) >= 2
UNION ALL
SELECT 'parcel_to_many_pins', objectid, count(DISTINCT named_version)
FROM imgs GROUP BY objectid HAVING count(DISTINCT pin) >= 2 AND count(DISTINCT named_version) >= 2
