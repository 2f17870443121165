SELECT addr_std, mapreg, count(*) AS count
FROM parcels WHERE status IN (1, 3) AND pin IS NULL AND addr_std IS NULL
GROUP BY addr_std, mapreg
ORDER BY count DESC, mapreg NULLS LAST
