SELECT l.pin_assigned, l.parcel_objectid,
       CASE WHEN p.objectid IS NULL THEN 'missing_parcel'
            WHEN p.pin IS NULL THEN 'pin_cleared'
            WHEN p.pin <> l.pin_assigned THEN 'pin_changed'
            ELSE 'inactive' END AS drift,
       p.pin AS current_pin, p.status AS current_status
FROM pin_log l LEFT JOIN parcels p ON p.objectid = l.parcel_objectid
WHERE p.objectid IS NULL OR p.pin IS NULL OR p.pin <> l.pin_assigned OR p.status IS NULL OR p.status NOT IN (1, 3)
