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
f AS (SELECT sid, arg_min_null(v, (ts, log)) AS x FROM v WHERE uid IS NOT NULL GROUP BY sid)
SELECT sid AS session_id, TRY_CAST(x.uid AS BIGINT) AS user_id, epoch_ms(x.ts) AS login_time, x.day AS login_day,
       x.mid, x.ch AS channel, x.ar AS province_id, x.vc AS version, x.md AS model, x.ba AS brand, x.os
FROM f WHERE TRY_CAST(x.uid AS BIGINT) IS NOT NULL
