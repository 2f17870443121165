SELECT count(*) AS n_groups FROM (
  SELECT DISTINCT mapreg FROM parcels
  WHERE status IN (1, 3) AND addr_std IS NULL AND mapreg IS NOT NULL) g
