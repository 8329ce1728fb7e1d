WITH lines AS (SELECT DISTINCT log FROM app_log WHERE json_valid(log)),
v AS (
    SELECT CAST(json_extract(log, '$.ts') AS BIGINT) AS ts, json_extract_string(log, '$.common.mid') AS mid,
           json_extract_string(log, '$.page.page_id') AS page
    FROM lines WHERE json_extract_string(log, '$.page.page_id') IS NOT NULL),
w AS (SELECT * FROM v WHERE DATE '1970-01-01' + CAST(floor((ts + 28800000) / 86400000) AS INTEGER)
                            BETWEEN DATE '2024-04-08' AND DATE '2024-04-14'),
m AS (SELECT mid, count(DISTINCT page) = 1 AS single FROM w GROUP BY mid),
pm AS (SELECT DISTINCT page, w.mid, m.single FROM w JOIN m ON m.mid IS NOT DISTINCT FROM w.mid)
SELECT page AS page_id, count(*) AS visitor_count, count(*) FILTER (WHERE single) AS single_page_visitors,
       round(CAST(count(*) FILTER (WHERE single) AS DECIMAL(30,6)) * 100 / count(*), 2) AS bounce_pct
FROM pm GROUP BY page
