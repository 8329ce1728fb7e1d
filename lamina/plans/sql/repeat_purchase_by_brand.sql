WITH h AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY operate_time DESC NULLS LAST, ds DESC) AS rn
        FROM (SELECT DISTINCT * FROM trade_orders)) WHERE rn = 1),
l AS (SELECT DISTINCT * FROM trade_lines),
ol AS (SELECT l.*, h.user_id, h.province_id, h.payment_status, h.payment_type, h.callback_time,
              CAST(l.create_time + INTERVAL 8 HOUR AS DATE) AS order_day
       FROM l JOIN h ON h.id = l.order_id),
u AS (SELECT s.tm_id, max(s.tm_name) AS tm_name, ol.user_id, count(*) AS n
      FROM ol JOIN skus s ON s.id = ol.sku_id
      WHERE ol.order_day BETWEEN DATE '2024-03-16' AND DATE '2024-04-14' GROUP BY s.tm_id, ol.user_id)
SELECT tm_id, max(tm_name) AS tm_name, count(*) AS buyer_count, count(*) FILTER (WHERE n >= 2) AS repeat_buyer_count,
       round(CAST(count(*) FILTER (WHERE n >= 2) AS DECIMAL(30,6)) / count(*), 2) AS repeat_rate
FROM u GROUP BY tm_id
