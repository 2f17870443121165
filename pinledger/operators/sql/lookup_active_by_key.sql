SELECT objectid FROM parcels WHERE status IN (1, 3) AND addr_std = '' AND mapreg = ''
