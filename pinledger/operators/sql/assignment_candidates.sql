SELECT objectid FROM parcels
WHERE status IN (1, 3) AND pin IS NULL AND coalesce(addr_std, '') = '' AND coalesce(mapreg, '') = ''
