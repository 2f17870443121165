WITH s AS (SELECT greatest(coalesce(max(pin), 1999000000), 1999000000) AS seed FROM parcels),
     d AS (SELECT pin FROM parcels WHERE status IN (1, 3) AND pin IS NOT NULL GROUP BY pin HAVING count(*) > 1)
SELECT p.objectid, p.pin AS old_pin, CAST(s.seed + row_number() OVER (ORDER BY p.pin, p.objectid) AS BIGINT) AS new_pin
FROM parcels p, s WHERE p.status IN (1, 3) AND p.pin IN (SELECT pin FROM d)
