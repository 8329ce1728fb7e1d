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
se AS (SELECT sid, arg_min_null(ch, (ts, log)) AS ch, arg_min_null(mid, (ts, log)) AS mid,
              CAST(date_trunc('month', arg_min_null(day, (ts, log))) AS DATE) AS month, sum(coalesce(during_time, 0)) AS ms
       FROM v GROUP BY sid),
g AS (SELECT month, ch AS channel, count(*) AS session_count, count(DISTINCT mid) AS visitor_count,
             CAST(sum(ms) AS DECIMAL(24,0)) / 1000 AS total_stay_seconds FROM se GROUP BY 1, 2)
SELECT month, channel, session_count, visitor_count, total_stay_seconds,
       round(CAST(total_stay_seconds AS DECIMAL(30,6)) / session_count, 2) AS stay_per_session,
       round(CAST(session_count AS DECIMAL(30,6)) / sum(session_count) OVER (PARTITION BY month), 4) AS session_share
FROM g
