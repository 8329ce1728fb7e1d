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
lg AS (SELECT sid, arg_min_null(uid, (ts, log)) AS uid_text, min(ts) AS lts FROM v WHERE uid IS NOT NULL GROUP BY sid),
logins AS (SELECT TRY_CAST(uid_text AS BIGINT) AS user_id,
                  DATE '1970-01-01' + CAST(floor((lts + 28800000) / 86400000) AS INTEGER) AS login_day
           FROM lg WHERE TRY_CAST(uid_text AS BIGINT) IS NOT NULL),
mem AS (SELECT after.id AS user_id,
               CAST(TRY_CAST(replace(arg_min_null(after.create_time, ts), 'Z', '') AS TIMESTAMP) + INTERVAL 8 HOUR AS DATE) AS register_day
        FROM member_log WHERE op IN ('c', 'r') AND after.id IS NOT NULL GROUP BY 1),
la AS (
    SELECT m.user_id, m.register_day,
           coalesce(max(l.login_day), m.register_day) AS last_d,
           coalesce(max(l.login_day) FILTER (WHERE l.login_day <= DATE '2024-04-13'), m.register_day) AS last_y,
           coalesce(bool_or(l.login_day = DATE '2024-04-14'), false) AS on_d
    FROM mem m LEFT JOIN logins l ON l.user_id = m.user_id AND l.login_day <= DATE '2024-04-14'
    GROUP BY m.user_id, m.register_day),
w AS (SELECT * FROM (VALUES (1), (7), (30)) x(n))
SELECT w.n AS window_days,
       (SELECT count(*) FROM la WHERE last_d BETWEEN DATE '2024-04-14' - (w.n - 1) AND DATE '2024-04-14') AS active_user_count,
       (SELECT count(*) FROM la WHERE register_day BETWEEN DATE '2024-04-14' - (w.n - 1) AND DATE '2024-04-14') AS new_user_count
FROM w
