SELECT p.pin, p.addr_std, p.mapreg, p.objectid, p.status, p.assessed_value, p.land_area_sqft,
       p.zoning, p.legal_desc, p.tags, p.last_edit
FROM parcels p
WHERE EXISTS (SELECT 1 FROM pin_overrides o
              WHERE o.addr_std = p.addr_std AND (o.mapreg IS NULL OR o.mapreg = p.mapreg))
