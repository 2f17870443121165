-- after: assignment_decisions
SELECT CAST(timezone('UTC', requested_at) AS DATE) AS day, outcome, count(*) AS n_requests,
       CAST(sum(n_parcels) AS BIGINT) AS n_parcels
FROM decisions GROUP BY 1, 2
