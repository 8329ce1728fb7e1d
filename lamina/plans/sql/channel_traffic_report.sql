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
w AS (SELECT * FROM (VALUES (1), (7), (30)) x(n)),
sd AS (SELECT day, sid, arg_min_null(ch, (ts, log)) AS ch, arg_min_null(mid, (ts, log)) AS mid, count(*) AS pages,
              sum(coalesce(during_time, 0)) AS ms FROM v GROUP BY day, sid)
SELECT w.n AS window_days, ch AS channel, count(DISTINCT mid) AS device_count, count(*) AS session_count,
       CAST(floor(sum(ms) / (count(*) * 1000)) AS BIGINT) AS avg_session_seconds,
       CAST(floor(sum(pages) / count(*)) AS BIGINT) AS avg_page_count,
       round(CAST(count(*) FILTER (WHERE pages = 1) AS DECIMAL(30,6)) / count(*), 2) AS bounce_rate
FROM w JOIN sd ON sd.day BETWEEN DATE '2024-04-14' - (w.n - 1) AND DATE '2024-04-14'
GROUP BY w.n, ch
