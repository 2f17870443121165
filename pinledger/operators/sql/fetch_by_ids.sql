SELECT * FROM parcels WHERE objectid IN (SELECT objectid FROM parcel_deletes)
