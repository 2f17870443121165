-- after: version_views
SELECT n.named_version, n.objectid, n.pin,
       (SELECT count(*) FROM parcels p WHERE p.pin = n.pin AND p.status IN (1, 3) AND p.objectid <> n.objectid) AS n_holders,
       EXISTS (SELECT 1 FROM pin_log l WHERE l.pin_assigned = n.pin) AS logged,
       n.pin > (SELECT greatest(max(pin), 1999000000) FROM parcels) AS ahead
FROM net n
WHERE n.change = 'upsert' AND n.pin IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM parcels p WHERE p.objectid = n.objectid AND p.pin = n.pin)
  AND NOT EXISTS (SELECT 1 FROM pin_log l WHERE l.parcel_objectid = n.objectid AND l.pin_assigned = n.pin)
