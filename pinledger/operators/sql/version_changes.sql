-- after: version_views
, mine AS (
  SELECT v.named_version, w.objectid,
         {'objectid': w.objectid, 'pin': w.pin, 'addr_std': w.addr_std, 'mapreg': w.mapreg, 'status': w.status,
          'assessed_value': w.assessed_value, 'land_area_sqft': w.land_area_sqft, 'zoning': w.zoning,
          'legal_desc': w.legal_desc, 'tags': w.tags, 'last_edit': w.last_edit} AS img
  FROM versions v JOIN views w ON w.named_version = v.named_version
  WHERE v.parent_version IS NOT NULL),
theirs AS (
  SELECT v.named_version, w.objectid,
         {'objectid': w.objectid, 'pin': w.pin, 'addr_std': w.addr_std, 'mapreg': w.mapreg, 'status': w.status,
          'assessed_value': w.assessed_value, 'land_area_sqft': w.land_area_sqft, 'zoning': w.zoning,
          'legal_desc': w.legal_desc, 'tags': w.tags, 'last_edit': w.last_edit} AS img
  FROM versions v JOIN views w ON w.named_version = v.parent_version),
diff AS (
  SELECT coalesce(m.named_version, t.named_version) AS named_version, m.img AS mine, t.img AS theirs
  FROM mine m FULL JOIN theirs t ON m.named_version = t.named_version AND m.objectid = t.objectid
  WHERE m.img IS DISTINCT FROM t.img)
SELECT named_version, 'add' AS change, mine.* FROM diff WHERE mine IS NOT NULL
UNION ALL
SELECT named_version, 'delete' AS change, theirs.* FROM diff WHERE theirs IS NOT NULL
