WITH RECURSIVE up(named_version, cur, depth, path) AS (
  SELECT named_version, parent_version, 0, named_version FROM versions
  UNION ALL
  SELECT u.named_version, v.parent_version, u.depth + 1, v.named_version || '/' || u.path
  FROM up u JOIN versions v ON v.named_version = u.cur)
SELECT named_version, CAST(depth AS INTEGER) AS depth, path, split_part(path, '/', 1) AS root
FROM up WHERE cur IS NULL
