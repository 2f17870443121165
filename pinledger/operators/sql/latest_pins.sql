SELECT pin, addr_std, objectid, mapreg, status, assessed_value, land_area_sqft, zoning, legal_desc, tags, last_edit
FROM parcels ORDER BY pin DESC NULLS LAST, objectid
