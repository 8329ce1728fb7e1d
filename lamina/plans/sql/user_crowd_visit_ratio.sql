WITH lines AS (SELECT DISTINCT log FROM app_log WHERE json_valid(log)),
v AS (
    SELECT log, CAST(json_extract(log, '$.ts') AS BIGINT) AS ts, json_extract_string(log, '$.common.ch') AS ch,
           json_extract_string(log, '$.common.mid') AS mid, json_extract_string(log, '$.common.uid') AS uid,
           json_extract_string(log, '$.common.sid') AS sid, json_extract_string(log, '$.page.page_id') AS page_id,
           json_extract_string(log, '$.page.item') AS item, json_extract_string(log, '$.page.item_type') AS item_type,
           DATE '1970-01-01' + CAST(floor((CAST(json_extract(log, '$.ts') AS BIGINT) + 28800000) / 86400000) AS INTEGER) AS day
    FROM lines WHERE json_extract_string(log, '$.page.page_id') IS NOT NULL),
r AS (
    SELECT coalesce(after.id, before.id) AS user_id, op, after,
           row_number() OVER (PARTITION BY coalesce(after.id, before.id)
                              ORDER BY ts DESC, CASE op WHEN 'd' THEN 3 WHEN 'u' THEN 2 WHEN 'c' THEN 1 WHEN 'r' THEN 0 ELSE -1 END DESC) AS rn
    FROM member_log WHERE coalesce(after.id, before.id) IS NOT NULL),
m AS (SELECT user_id, after FROM r WHERE rn = 1 AND op <> 'd' AND after.id IS NOT NULL),
c AS (SELECT user_id, city_id, city_tier FROM retail_log WHERE kind = 'city'
      QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY create_time DESC, city_id DESC NULLS LAST, city_tier DESC NULLS LAST) = 1),
b AS (SELECT CAST(user_id AS VARCHAR) AS uid, coalesce(city_tier, 'other') AS city_level,
             CASE WHEN trim(after.gender) <> '' THEN after.gender ELSE 'unknown' END AS gender,
             date_part('year', age(DATE '2024-04-14', DATE '1970-01-01' + TRY_CAST(after.birthday AS INTEGER))) AS years
      FROM m LEFT JOIN c USING (user_id))
SELECT CASE WHEN years IS NULL THEN 'unknown' WHEN years <= 18 THEN '0-18' WHEN years <= 25 THEN '19-25'
            WHEN years <= 35 THEN '26-35' WHEN years <= 45 THEN '36-45' ELSE '46+' END AS age_group,
       gender, city_level, count(*) AS visit_count, count(DISTINCT uid) AS visitor_count,
       count(*) / sum(count(*)) OVER () AS visit_ratio
FROM v JOIN b USING (uid) WHERE day BETWEEN DATE '2024-03-16' AND DATE '2024-04-14' GROUP BY 1, 2, 3
