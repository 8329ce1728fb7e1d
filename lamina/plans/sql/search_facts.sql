WITH lines AS (SELECT DISTINCT log FROM app_log WHERE json_valid(log)),
v AS (
    SELECT log, CAST(json_extract(log, '$.ts') AS BIGINT) AS ts, json_extract_string(log, '$.common.ch') AS ch,
           json_extract_string(log, '$.common.mid') AS mid, json_extract_string(log, '$.common.uid') AS uid,
           json_extract_string(log, '$.common.sid') AS sid, json_extract_string(log, '$.page.page_id') AS page_id,
           json_extract_string(log, '$.page.item') AS item, json_extract_string(log, '$.page.item_type') AS item_type,
           DATE '1970-01-01' + CAST(floor((CAST(json_extract(log, '$.ts') AS BIGINT) + 28800000) / 86400000) AS INTEGER) AS day
    FROM lines WHERE json_extract_string(log, '$.page.page_id') IS NOT NULL),
n AS (SELECT *, lead(page_id) OVER w AS next_page, lead(item_type) OVER w AS next_type, lead(item) OVER w AS next_item
      FROM v WINDOW w AS (PARTITION BY sid ORDER BY ts, log)),
s AS (SELECT *, lower(regexp_replace(item, '^\s+|\s+$', '', 'g')) AS keyword,
             CASE WHEN sid IS NOT NULL AND next_page = 'good_detail' AND next_type = 'sku_id'
                  THEN TRY_CAST(next_item AS BIGINT) END AS clicked_sku_id
      FROM n WHERE item_type = 'keyword')
SELECT sid AS session_id, mid, TRY_CAST(uid AS BIGINT) AS user_id, keyword, make_timestamp(ts * 1000) AS search_time,
       day AS search_day, clicked_sku_id, category3_id, category3_name, tm_id, tm_name
FROM s LEFT JOIN skus ON skus.id = clicked_sku_id WHERE keyword <> ''
