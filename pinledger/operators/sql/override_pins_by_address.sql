WITH hits AS (
  SELECT p.objectid, o.pin, row_number() OVER (PARTITION BY p.objectid ORDER BY o.seq DESC) AS rn
  FROM parcels p JOIN pin_overrides o
    ON o.addr_std = p.addr_std AND (o.mapreg IS NULL OR o.mapreg = p.mapreg)
)
SELECT p.objectid, CASE WHEN h.objectid IS NOT NULL THEN h.pin ELSE p.pin END AS pin,
       p.addr_std, p.mapreg, p.status, p.assessed_value, p.land_area_sqft, p.zoning, p.legal_desc, p.tags, p.last_edit
FROM parcels p LEFT JOIN (SELECT * FROM hits WHERE rn = 1) h USING (objectid)
