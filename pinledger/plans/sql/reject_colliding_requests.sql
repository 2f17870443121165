-- after: assignment_decisions
SELECT request_id, named_version, objectid, new_pin FROM numbered
WHERE request_id NOT IN (SELECT request_id FROM collisions)
