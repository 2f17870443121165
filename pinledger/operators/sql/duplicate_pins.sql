SELECT pin AS "PIN", count(*) AS "Duplicates Count"
FROM parcels WHERE status IN (1, 3) AND pin IS NOT NULL
GROUP BY pin HAVING count(*) > 1
ORDER BY count(*) DESC, pin
