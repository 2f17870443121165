-- after: assignment_decisions
SELECT k.new_pin AS "NEW PIN", k.named_version, k.request_id, w.objectid, k.new_pin AS pin, w.addr_std, w.mapreg,
       w.status, w.assessed_value, w.land_area_sqft, w.zoning, w.legal_desc, w.tags, w.last_edit
FROM kept k JOIN views w ON w.named_version = k.named_version AND w.objectid = k.objectid
