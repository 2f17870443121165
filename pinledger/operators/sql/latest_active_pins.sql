SELECT pin, addr_std, mapreg, status, objectid, assessed_value, land_area_sqft, zoning, legal_desc, tags, last_edit
FROM parcels WHERE status IN (1, 3) ORDER BY pin DESC NULLS LAST, objectid
