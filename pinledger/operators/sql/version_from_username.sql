SELECT DISTINCT request_id, username, replace(username, '.', '_') AS named_version FROM requests
