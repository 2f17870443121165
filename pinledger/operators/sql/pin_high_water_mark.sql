SELECT CAST(greatest(coalesce(max(pin), 1999000000), 1999000000) AS BIGINT) AS seed FROM parcels
