SELECT * FROM parcels
WHERE coalesce(addr_std, '') = '' AND coalesce(mapreg, '') = ''
