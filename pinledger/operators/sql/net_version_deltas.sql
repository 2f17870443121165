-- after: version_views
SELECT named_version, objectid, state_id, change, pin, addr_std, mapreg, status, assessed_value, land_area_sqft,
       zoning, legal_desc, tags, last_edit
FROM net
