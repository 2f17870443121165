-- after: version_views
-- Shared prefix: the batch decisions, computed by brute force over every version's full view.
, ws AS (
  SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31)
         || ' ' || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195)
         || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202)
         || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) AS c),
req AS (
  SELECT r.request_id, r.requested_at, replace(r.username, '.', '_') AS named_version,
         replace(r.username, '.', '_') IN (SELECT named_version FROM versions) AS known,
         coalesce(r.addr_std, '') AS ka, coalesce(r.mapreg, '') AS km, trim(lower(r.parcel_type), ws.c) AS ptype
  FROM (SELECT DISTINCT * FROM requests) r, ws),
firsts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY named_version, ka, km ORDER BY requested_at, request_id) AS rn
    FROM req WHERE known) x
  WHERE rn = 1),
matches AS (
  SELECT f.request_id, f.named_version, f.requested_at, f.ptype, w.objectid, w.addr_std, w.mapreg
  FROM firsts f JOIN views w
    ON w.named_version = f.named_version AND w.status IN (1, 3) AND w.pin IS NULL
   AND (w.addr_std = f.ka OR (f.ka = '' AND w.addr_std IS NULL))
   AND (w.mapreg = f.km OR (f.km = '' AND w.mapreg IS NULL))),
seed AS (SELECT greatest(coalesce(max(pin), 1999000000), 1999000000) AS s FROM parcels),
numbered AS (
  SELECT m.*, CAST(seed.s + row_number() OVER (ORDER BY m.requested_at, m.request_id, m.objectid) AS BIGINT) AS new_pin
  FROM matches m, seed),
collisions AS (
  SELECT n.request_id, n.named_version, n.new_pin AS pin, count(*) + 1 AS n_holders
  FROM numbered n JOIN views w
    ON w.named_version = n.named_version AND w.pin = n.new_pin AND w.status IN (1, 3)
  GROUP BY n.request_id, n.named_version, n.new_pin),
logged AS (SELECT DISTINCT n.request_id FROM numbered n JOIN pin_log l ON l.pin_assigned = n.new_pin),
per_req AS (SELECT request_id, count(*) AS n, min(new_pin) AS lo, max(new_pin) AS hi FROM numbered GROUP BY request_id),
first_out AS (
  SELECT f.named_version, f.ka, f.km, f.request_id AS first_id, p.n, p.lo, p.hi,
         CASE WHEN p.n IS NULL THEN 'no_match'
              WHEN f.request_id IN (SELECT request_id FROM collisions) THEN 'collision'
              WHEN f.request_id IN (SELECT request_id FROM logged) THEN 'audit_conflict'
              ELSE 'assigned' END AS outcome
  FROM firsts f LEFT JOIN per_req p USING (request_id)),
decisions AS (
  SELECT r.request_id, r.named_version, r.requested_at, r.ptype,
         CASE WHEN NOT r.known THEN 'unknown_version'
              WHEN r.request_id = fo.first_id THEN fo.outcome
              WHEN fo.outcome IN ('collision', 'audit_conflict') THEN 'deferred'
              ELSE 'no_match' END AS outcome,
         CASE WHEN r.request_id = fo.first_id AND fo.n IS NOT NULL THEN fo.n ELSE 0 END AS n_parcels,
         CASE WHEN r.request_id = fo.first_id THEN fo.lo END AS first_pin,
         CASE WHEN r.request_id = fo.first_id THEN fo.hi END AS last_pin
  FROM req r LEFT JOIN first_out fo ON fo.named_version = r.named_version AND fo.ka = r.ka AND fo.km = r.km),
kept AS (
  SELECT n.* FROM numbered n JOIN decisions d USING (request_id) WHERE d.outcome = 'assigned')
