SELECT * FROM parcels WHERE status = 1 OR status = 3
