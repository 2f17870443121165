-- after: assignment_decisions
, cand AS (SELECT request_id, objectid AS parcel_objectid, new_pin AS pin_assigned FROM numbered
           WHERE request_id NOT IN (SELECT request_id FROM collisions))
SELECT request_id, parcel_objectid, pin_assigned, 'null' AS reason FROM cand WHERE pin_assigned IS NULL
UNION ALL
SELECT request_id, parcel_objectid, pin_assigned, 'repeated' FROM cand
WHERE pin_assigned IN (SELECT pin_assigned FROM cand GROUP BY pin_assigned HAVING count(*) > 1)
UNION ALL
SELECT request_id, parcel_objectid, pin_assigned, 'logged' FROM cand
WHERE pin_assigned IN (SELECT pin_assigned FROM pin_log)
