-- after: assignment_decisions
SELECT request_id, named_version, outcome, CAST(n_parcels AS BIGINT) AS n_parcels, first_pin, last_pin FROM decisions
