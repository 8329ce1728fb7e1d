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
h AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY operate_time DESC NULLS LAST, ds DESC) AS rn
        FROM (SELECT DISTINCT * FROM trade_orders)) WHERE rn = 1),
l AS (SELECT DISTINCT * FROM trade_lines),
ol AS (SELECT l.*, h.user_id, h.province_id, h.payment_status, h.payment_type, h.callback_time,
              CAST(l.create_time + INTERVAL 8 HOUR AS DATE) AS order_day
       FROM l JOIN h ON h.id = l.order_id),
w AS (SELECT * FROM (VALUES (1), (7), (30)) x(n)),
dv AS (SELECT TRY_CAST(item AS BIGINT) AS sku_id, mid, day FROM v
       WHERE page_id = 'good_detail' AND item_type = 'sku_id' AND TRY_CAST(item AS BIGINT) IS NOT NULL),
pl AS (SELECT sku_id, user_id, split_total_amount AS amt, sku_num, CAST(callback_time + INTERVAL 8 HOUR AS DATE) AS day
       FROM ol WHERE payment_status = '1602' AND callback_time IS NOT NULL),
a AS (SELECT w.n, sku_id, count(DISTINCT mid) AS visitor_count, count(*) AS view_count
      FROM w JOIN dv ON dv.day BETWEEN DATE '2024-04-14' - (w.n - 1) AND DATE '2024-04-14' GROUP BY 1, 2),
b AS (SELECT w.n, sku_id, sum(amt) AS pay_amount, count(DISTINCT user_id) AS buyer_count, sum(sku_num) AS pay_quantity
      FROM w JOIN pl ON pl.day BETWEEN DATE '2024-04-14' - (w.n - 1) AND DATE '2024-04-14' GROUP BY 1, 2)
SELECT coalesce(a.n, b.n) AS window_days, coalesce(a.sku_id, b.sku_id) AS sku_id,
       coalesce(a.visitor_count, 0) AS visitor_count, coalesce(a.view_count, 0) AS view_count,
       coalesce(b.pay_amount, 0) AS pay_amount, coalesce(b.buyer_count, 0) AS buyer_count,
       coalesce(b.pay_quantity, 0) AS pay_quantity
FROM a FULL JOIN b ON a.n = b.n AND a.sku_id = b.sku_id
