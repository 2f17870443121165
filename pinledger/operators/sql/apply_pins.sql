WITH s AS (SELECT greatest(coalesce(max(pin), 1999000000), 1999000000) AS seed FROM parcels),
     a AS (SELECT objectid, s.seed + row_number() OVER (ORDER BY objectid) AS new_pin
           FROM parcels, s WHERE status IN (1, 3) AND pin IS NULL)
SELECT p.objectid, CAST(coalesce(a.new_pin, p.pin) AS BIGINT) AS pin, p.addr_std, p.mapreg, p.status,
       p.assessed_value, p.land_area_sqft, p.zoning, p.legal_desc, p.tags, p.last_edit
FROM parcels p LEFT JOIN a USING (objectid)
