-- after: assignment_decisions
SELECT request_id, outcome, CAST(CASE WHEN outcome = 'assigned' THEN n_parcels ELSE 0 END AS BIGINT) AS n_assigned
FROM decisions
