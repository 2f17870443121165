WITH o AS (SELECT addr_std, mapreg, pin FROM pin_overrides
           WHERE mapreg IS NOT NULL AND pin IS NOT NULL ORDER BY seq LIMIT 1)
SELECT p.objectid,
       CASE WHEN EXISTS (SELECT 1 FROM o WHERE o.addr_std = p.addr_std AND o.mapreg = p.mapreg)
            THEN (SELECT pin FROM o) ELSE p.pin END AS pin,
       p.addr_std, p.mapreg, p.status, p.assessed_value, p.land_area_sqft, p.zoning, p.legal_desc, p.tags, p.last_edit
FROM parcels p
