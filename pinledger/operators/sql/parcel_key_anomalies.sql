WITH ws AS (
  SELECT '[' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31)
         || ' ' || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195)
         || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202)
         || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) || ']' AS c
), issues AS (
  SELECT objectid, 'mapreg_format' AS issue, addr_std, mapreg FROM parcels
  WHERE mapreg IS NOT NULL AND mapreg <> '' AND NOT regexp_full_match(mapreg, '[0-9]{3}[A-Z][0-9]{6}')
  UNION ALL
  SELECT objectid, 'addr_spaces', addr_std, mapreg FROM parcels, ws
  WHERE regexp_matches(addr_std, '^' || ws.c || '|' || ws.c || '$|' || ws.c || ws.c)
  UNION ALL
  SELECT objectid, 'addr_case', addr_std, mapreg FROM parcels WHERE regexp_matches(addr_std, '\p{Ll}')
  UNION ALL
  SELECT objectid, 'addr_non_ascii', addr_std, mapreg FROM parcels WHERE regexp_matches(addr_std, '[^\x00-\x7F]')
)
SELECT * FROM issues
