SELECT pin, addr_std, mapreg, objectid, status, assessed_value, land_area_sqft, zoning, legal_desc, tags, last_edit
FROM parcels WHERE status IN (1, 3) AND pin IS NULL ORDER BY objectid
