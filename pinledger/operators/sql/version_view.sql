-- after: version_views
SELECT objectid, pin, addr_std, mapreg, status, assessed_value, land_area_sqft, zoning, legal_desc, tags, last_edit
FROM views WHERE named_version = (SELECT named_version FROM busiest WHERE rank = 1)
