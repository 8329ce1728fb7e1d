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
r AS (
    SELECT coalesce(after.id, before.id) AS mid, op, after, ts,
           row_number() OVER (PARTITION BY coalesce(after.id, before.id)
                              ORDER BY ts DESC, CASE op WHEN 'd' THEN 3 WHEN 'u' THEN 2 WHEN 'c' THEN 1 WHEN 'r' THEN 0 ELSE -1 END DESC) AS rn
    FROM member_log WHERE coalesce(after.id, before.id) IS NOT NULL),
m AS (SELECT CAST(mid AS VARCHAR) AS user_id, after.gender AS gender,
             date_part('year', age(DATE '2024-04-14', DATE '1970-01-01' + TRY_CAST(after.birthday AS INTEGER))) AS age
      FROM r WHERE rn = 1 AND op <> 'd'),
b AS (SELECT user_id, gender, CASE WHEN age <= 18 THEN '0-18' WHEN age <= 25 THEN '19-25' WHEN age <= 35 THEN '26-35'
                                   WHEN age <= 45 THEN '36-45' ELSE '46+' END AS age_band FROM m),
g AS (SELECT b.age_band, b.gender, count(*) AS visit_count, count(DISTINCT v.uid) AS visitor_count
      FROM v JOIN b ON b.user_id = v.uid
      WHERE v.day BETWEEN DATE '2024-03-16' AND DATE '2024-04-14' GROUP BY 1, 2)
SELECT age_band, gender, visit_count, visitor_count,
       round(CAST(visit_count AS DECIMAL(30,6)) / sum(visit_count) OVER (), 4) AS visit_share
FROM g
