-- after: assignment_decisions
SELECT request_id, named_version, objectid FROM matches
