-- after: assignment_decisions
SELECT DISTINCT r.request_id, r.requested_at, r.received_at, r.username, r.addr_std, r.mapreg, r.parcel_type,
       r.client, r.note
FROM requests r
WHERE replace(r.username, '.', '_') IN (SELECT named_version FROM versions)
  AND r.request_id NOT IN (SELECT request_id FROM matches)
