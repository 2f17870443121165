-- after: version_views
SELECT named_version, 'duplicate_pins' AS report, pin, CAST(NULL AS VARCHAR) AS addr_std,
       CAST(NULL AS VARCHAR) AS mapreg, count(*) AS n
FROM views WHERE status IN (1, 3) AND pin IS NOT NULL
GROUP BY named_version, pin HAVING count(*) > 1
UNION ALL
SELECT named_version, 'missing_pins', CAST(NULL AS BIGINT), coalesce(addr_std, ''), coalesce(mapreg, ''), count(*)
FROM views WHERE status IN (1, 3) AND pin IS NULL
GROUP BY named_version, addr_std, mapreg
