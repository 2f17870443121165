SELECT objectid, pin FROM parcels
WHERE status IN (1, 3) AND objectid IN (SELECT parcel_objectid FROM pin_log WHERE parcel_objectid IS NOT NULL)
