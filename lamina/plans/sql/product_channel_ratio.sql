WITH lines AS (SELECT DISTINCT log FROM app_log WHERE json_valid(log)),
v AS (
    SELECT log, CAST(json_extract(log, '$.ts') AS BIGINT) AS ts, json_extract_string(log, '$.common.ch') AS ch,
           json_extract_string(log, '$.common.mid') AS mid, json_extract_string(log, '$.common.uid') AS uid,
           json_extract_string(log, '$.common.sid') AS sid, json_extract_string(log, '$.page.page_id') AS page_id,
           json_extract_string(log, '$.page.item') AS item, json_extract_string(log, '$.page.item_type') AS item_type,
           DATE '1970-01-01' + CAST(floor((CAST(json_extract(log, '$.ts') AS BIGINT) + 28800000) / 86400000) AS INTEGER) AS day
    FROM lines WHERE json_extract_string(log, '$.page.page_id') IS NOT NULL),
p(period, first_day) AS (VALUES ('day', DATE '2024-04-14'), ('7d', DATE '2024-04-08'), ('30d', DATE '2024-03-16')),
d AS (SELECT day, TRY_CAST(item AS BIGINT) AS sku_id, ch, mid FROM v
      WHERE page_id = 'good_detail' AND item_type = 'sku_id' AND mid IS NOT NULL AND ch IS NOT NULL
        AND TRY_CAST(item AS BIGINT) IN (SELECT id FROM skus)),
w AS (SELECT day, sku_id, count(DISTINCT mid) AS n FROM d GROUP BY ALL),
r AS (SELECT day, sku_id, ch, count(DISTINCT mid) / any_value(n) AS share FROM d JOIN w USING (day, sku_id) GROUP BY ALL)
SELECT period, sku_id, ch AS channel, 100 * avg(share) AS visitor_ratio
FROM r JOIN p ON day BETWEEN first_day AND DATE '2024-04-14' GROUP BY ALL
