SELECT requester_named_version AS named_version,
       CAST(date_trunc('month', CAST(timezone('UTC', request_date) AS DATE)) AS DATE) AS month,
       count(*) AS n_pins, count(DISTINCT request_date) AS n_requests
FROM pin_log GROUP BY 1, 2
