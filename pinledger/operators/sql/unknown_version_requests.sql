SELECT DISTINCT request_id, username, replace(username, '.', '_') AS named_version
FROM requests
WHERE replace(username, '.', '_') NOT IN (SELECT named_version FROM versions)
