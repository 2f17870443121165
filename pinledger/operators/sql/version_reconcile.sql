-- after: version_views
, a AS (SELECT objectid, {'objectid': objectid, 'pin': pin, 'addr_std': addr_std, 'mapreg': mapreg, 'status': status,
          'assessed_value': assessed_value, 'land_area_sqft': land_area_sqft, 'zoning': zoning,
          'legal_desc': legal_desc, 'tags': tags, 'last_edit': last_edit} AS img FROM parcels),
p AS (SELECT objectid, {'objectid': objectid, 'pin': pin, 'addr_std': addr_std, 'mapreg': mapreg, 'status': status,
          'assessed_value': assessed_value, 'land_area_sqft': land_area_sqft, 'zoning': zoning,
          'legal_desc': legal_desc, 'tags': tags, 'last_edit': last_edit} AS img
      FROM views WHERE named_version = (SELECT named_version FROM busiest WHERE rank = 1)),
c AS (SELECT objectid, {'objectid': objectid, 'pin': pin, 'addr_std': addr_std, 'mapreg': mapreg, 'status': status,
          'assessed_value': assessed_value, 'land_area_sqft': land_area_sqft, 'zoning': zoning,
          'legal_desc': legal_desc, 'tags': tags, 'last_edit': last_edit} AS img
      FROM views WHERE named_version = (SELECT named_version FROM busiest WHERE rank = 2)),
ids AS (SELECT objectid FROM a UNION SELECT objectid FROM p UNION SELECT objectid FROM c),
m AS (
  SELECT CASE WHEN c.img IS NOT DISTINCT FROM a.img THEN p.img
              WHEN p.img IS NOT DISTINCT FROM a.img THEN c.img
              WHEN p.img IS NOT DISTINCT FROM c.img THEN p.img
              ELSE p.img END AS img,
         (c.img IS DISTINCT FROM a.img AND p.img IS DISTINCT FROM a.img AND p.img IS DISTINCT FROM c.img) AS conflict
  FROM ids LEFT JOIN a USING (objectid) LEFT JOIN p USING (objectid) LEFT JOIN c USING (objectid))
SELECT img.*, conflict FROM m WHERE img IS NOT NULL
