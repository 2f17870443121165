-- after: assignment_decisions
, held AS (
  SELECT n.request_id, n.named_version, n.new_pin AS pin, n.objectid, w.objectid AS holder_objectid
  FROM numbered n JOIN views w ON w.named_version = n.named_version AND w.pin = n.new_pin AND w.status IN (1, 3)),
sources AS (
  SELECT h.*, coalesce((SELECT arg_min(c.ancestor, c.distance) FROM chain c JOIN net e ON e.named_version = c.ancestor
                        WHERE c.named_version = h.named_version AND e.objectid = h.holder_objectid AND c.parent IS NOT NULL),
                       'DEFAULT') AS source_version
  FROM held h)
SELECT s.*, v.owner AS source_owner FROM sources s LEFT JOIN versions v ON v.named_version = s.source_version
