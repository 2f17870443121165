-- Shared prefix: every version's full view of the registry, built the slow, obvious way
-- (one copy of the base table per version), for checking the incremental plans.
WITH RECURSIVE
all_rows AS (
  SELECT named_version, objectid, state_id FROM parcel_adds
  UNION ALL
  SELECT named_version, objectid, state_id FROM parcel_deletes),
top_state AS (
  SELECT named_version, objectid, max(state_id) AS state_id FROM all_rows GROUP BY named_version, objectid),
net AS (
  SELECT t.named_version, t.objectid, t.state_id,
         CASE WHEN a.objectid IS NULL THEN 'delete' ELSE 'upsert' END AS change,
         a.pin, a.addr_std, a.mapreg, a.status, a.assessed_value, a.land_area_sqft, a.zoning, a.legal_desc,
         a.tags, a.last_edit
  FROM top_state t LEFT JOIN parcel_adds a
    ON a.named_version = t.named_version AND a.objectid = t.objectid AND a.state_id = t.state_id),
chain(named_version, ancestor, parent, distance) AS (
  SELECT named_version, named_version, parent_version, 0 FROM versions
  UNION ALL
  SELECT c.named_version, v.named_version, v.parent_version, c.distance + 1
  FROM chain c JOIN versions v ON v.named_version = c.parent),
eff AS (
  SELECT named_version, objectid, change, pin, addr_std, mapreg, status, assessed_value, land_area_sqft, zoning,
         legal_desc, tags, last_edit
  FROM (SELECT c.named_version, n.*  EXCLUDE (named_version),
               row_number() OVER (PARTITION BY c.named_version, n.objectid ORDER BY c.distance) AS rn
        FROM chain c JOIN net n ON n.named_version = c.ancestor
        WHERE c.parent IS NOT NULL) x
  WHERE rn = 1),
views AS (
  SELECT v.named_version, p.objectid, p.pin, p.addr_std, p.mapreg, p.status, p.assessed_value, p.land_area_sqft,
         p.zoning, p.legal_desc, p.tags, p.last_edit
  FROM versions v CROSS JOIN parcels p
  WHERE NOT EXISTS (SELECT 1 FROM eff e WHERE e.named_version = v.named_version AND e.objectid = p.objectid)
  UNION ALL
  SELECT named_version, objectid, pin, addr_std, mapreg, status, assessed_value, land_area_sqft, zoning,
         legal_desc, tags, last_edit
  FROM eff WHERE change = 'upsert'),
busiest AS (
  SELECT named_version, row_number() OVER (ORDER BY count(*) DESC, named_version) AS rank
  FROM parcel_adds GROUP BY named_version)
