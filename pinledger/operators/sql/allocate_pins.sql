WITH s AS (SELECT greatest(coalesce(max(pin), 1999000000), 1999000000) AS seed FROM parcels)
SELECT objectid, CAST(s.seed + row_number() OVER (ORDER BY objectid) AS BIGINT) AS new_pin
FROM parcels, s WHERE status IN (1, 3) AND pin IS NULL
