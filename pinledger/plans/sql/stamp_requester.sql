-- after: assignment_decisions
SELECT request_id, objectid, named_version AS requester_named_version, ptype AS parcel_type FROM kept
