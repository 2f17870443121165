SELECT pin, addr_std, mapreg, count(*) AS count
FROM parcels WHERE status IN (1, 3)
GROUP BY pin, addr_std, mapreg HAVING count(*) > 1
ORDER BY count DESC
