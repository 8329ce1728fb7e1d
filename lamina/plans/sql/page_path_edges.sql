WITH lines AS (SELECT DISTINCT log FROM app_log WHERE json_valid(log)),
v AS (
    SELECT log, CAST(json_extract(log, '$.ts') AS BIGINT) AS ts, json_extract_string(log, '$.common.sid') AS sid,
           json_extract_string(log, '$.page.page_id') AS page
    FROM lines WHERE json_extract_string(log, '$.page.page_id') IS NOT NULL),
d AS (SELECT * FROM v WHERE DATE '1970-01-01' + CAST(floor((ts + 28800000) / 86400000) AS INTEGER) = DATE '2024-04-14'),
s AS (SELECT *, row_number() OVER (PARTITION BY sid ORDER BY ts, log) AS n,
             lead(page) OVER (PARTITION BY sid ORDER BY ts, log) AS nxt FROM d)
SELECT 'step-' || n || ':' || page AS source,
       CASE WHEN nxt IS NULL THEN 'null' ELSE 'step-' || (n + 1) || ':' || nxt END AS target, count(*) AS path_count
FROM s GROUP BY 1, 2
