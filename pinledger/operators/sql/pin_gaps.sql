WITH v AS (SELECT DISTINCT pin_assigned AS a FROM pin_log WHERE pin_assigned >= 1999000000),
     n AS (SELECT a, lead(a) OVER (ORDER BY a) AS b FROM v)
SELECT a + 1 AS gap_start, b - 1 AS gap_end, b - a - 1 AS n_missing FROM n WHERE b > a + 1
