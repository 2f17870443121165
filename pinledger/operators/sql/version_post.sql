-- after: version_views
, chosen AS (SELECT named_version FROM busiest WHERE rank = 1),
parent AS (SELECT parent_version FROM versions WHERE named_version = (SELECT named_version FROM chosen)),
own AS (SELECT * FROM net WHERE named_version = (SELECT named_version FROM chosen))
SELECT objectid, pin, addr_std, mapreg, status, assessed_value, land_area_sqft, zoning, legal_desc, tags, last_edit
FROM views
WHERE named_version = (SELECT parent_version FROM parent) AND objectid NOT IN (SELECT objectid FROM own)
UNION ALL
SELECT objectid, pin, addr_std, mapreg, status, assessed_value, land_area_sqft, zoning, legal_desc, tags, last_edit
FROM own WHERE change = 'upsert'
