SELECT objectid, CASE WHEN addr_std IS NULL THEN '' ELSE addr_std END AS addr_std,
       CASE WHEN mapreg IS NULL THEN '' ELSE mapreg END AS mapreg
FROM parcels
