-- after: assignment_decisions
SELECT new_pin AS pin_assigned, named_version AS requester_named_version, addr_std, mapreg, ptype AS parcel_type,
       objectid AS parcel_objectid, requested_at AS request_date
FROM kept
