-- after: assignment_decisions
SELECT CAST(timezone('UTC', requested_at) AS DATE) AS batch_date, CAST(sum(n_parcels) AS BIGINT) AS n_numbers,
       min(first_pin) AS first_pin, max(last_pin) AS last_pin
FROM decisions WHERE outcome IN ('assigned', 'collision', 'audit_conflict') GROUP BY 1
