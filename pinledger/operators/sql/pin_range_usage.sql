WITH sizes AS (
  SELECT batch_id, dry_run, first_pin, last_pin, greatest(coalesce(last_pin - first_pin + 1, 0), 0) AS size
  FROM pin_ranges),
kept AS (
  SELECT *, CASE WHEN dry_run THEN 0 ELSE
    (SELECT count(DISTINCT pin_assigned) FROM pin_log WHERE pin_assigned BETWEEN first_pin AND last_pin) END AS kept
  FROM sizes)
SELECT batch_id, CAST(sum(size) AS BIGINT) AS n_used, CAST(sum(kept) AS BIGINT) AS n_kept,
       CAST(sum(CASE WHEN dry_run THEN 0 ELSE size - kept END) AS BIGINT) AS n_rejected,
       CAST(sum(CASE WHEN dry_run THEN size ELSE 0 END) AS BIGINT) AS n_dry_run
FROM kept GROUP BY batch_id
