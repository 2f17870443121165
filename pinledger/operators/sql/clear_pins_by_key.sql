SELECT objectid, CASE WHEN addr_std = '' AND mapreg = '' THEN NULL ELSE pin END AS pin,
       addr_std, mapreg, status, assessed_value, land_area_sqft, zoning, legal_desc, tags, last_edit
FROM parcels
