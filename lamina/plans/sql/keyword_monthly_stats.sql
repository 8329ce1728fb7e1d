WITH lines AS (SELECT DISTINCT log FROM app_log WHERE json_valid(log)),
v AS (
    SELECT log, CAST(json_extract(log, '$.ts') AS BIGINT) AS ts,
           json_extract_string(log, '$.common.ar') AS ar, json_extract_string(log, '$.common.ba') AS ba,
           json_extract_string(log, '$.common.ch') AS ch, json_extract_string(log, '$.common.is_new') AS is_new,
           json_extract_string(log, '$.common.md') AS md, json_extract_string(log, '$.common.mid') AS mid,
           json_extract_string(log, '$.common.os') AS os, json_extract_string(log, '$.common.uid') AS uid,
           json_extract_string(log, '$.common.vc') AS vc, json_extract_string(log, '$.common.sid') AS sid,
           json_extract_string(log, '$.page.page_id') AS page_id, json_extract_string(log, '$.page.last_page_id') AS last_page_id,
           json_extract_string(log, '$.page.item') AS item, json_extract_string(log, '$.page.item_type') AS item_type,
           json_extract_string(log, '$.page.from_pos_id') AS from_pos_id, json_extract_string(log, '$.page.from_pos_seq') AS from_pos_seq,
           json_extract_string(log, '$.page.refer_id') AS refer_id, CAST(json_extract(log, '$.page.during_time') AS BIGINT) AS during_time,
           lower(split_part(json_extract_string(log, '$.common.os'), ' ', 1)) AS device,
           DATE '1970-01-01' + CAST(floor((CAST(json_extract(log, '$.ts') AS BIGINT) + 28800000) / 86400000) AS INTEGER) AS day
    FROM lines WHERE json_extract_string(log, '$.page.page_id') IS NOT NULL),
s AS (SELECT *, lead(page_id) OVER (PARTITION BY sid ORDER BY ts, log) AS nxt FROM v),
k AS (SELECT date_trunc('month', day) AS month, lower(regexp_replace(item, '^\s+|\s+$', '', 'g')) AS keyword, mid, nxt
      FROM s WHERE item_type = 'keyword'),
g AS (SELECT CAST(month AS DATE) AS month, keyword, count(*) AS search_count, count(DISTINCT mid) AS searcher_count,
             count(*) FILTER (WHERE nxt = 'good_detail') AS click_count
      FROM k WHERE length(keyword) > 0 GROUP BY 1, 2)
SELECT month, keyword, search_count, searcher_count, click_count,
       round(CAST(click_count AS DECIMAL(30,6)) / search_count, 4) AS click_fraction,
       CAST(rank() OVER (PARTITION BY month ORDER BY search_count DESC) AS INTEGER) AS search_rank
FROM g
