-- after: assignment_decisions
SELECT request_id, named_version, objectid, requested_at AS request_date FROM kept
