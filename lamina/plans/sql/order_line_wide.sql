WITH r AS (
    SELECT coalesce(after.id, before.id) AS user_id, op, after,
           row_number() OVER (PARTITION BY coalesce(after.id, before.id)
                              ORDER BY ts DESC, CASE op WHEN 'd' THEN 3 WHEN 'u' THEN 2 WHEN 'c' THEN 1 WHEN 'r' THEN 0 ELSE -1 END DESC) AS rn
    FROM member_log WHERE coalesce(after.id, before.id) IS NOT NULL),
m AS (SELECT user_id, after FROM r WHERE rn = 1 AND op <> 'd' AND after.id IS NOT NULL),
c AS (SELECT user_id, city_id, city_tier FROM retail_log WHERE kind = 'city'
      QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY create_time DESC, city_id DESC NULLS LAST, city_tier DESC NULLS LAST) = 1),
h AS (SELECT * FROM trade_orders
      QUALIFY row_number() OVER (PARTITION BY id ORDER BY operate_time DESC NULLS LAST, ds DESC) = 1)
SELECT l.id AS line_id, l.order_id, h.user_id, h.create_time AS order_time, CAST(h.create_time + INTERVAL 8 HOUR AS DATE) AS order_day,
       h.callback_time AS pay_time, h.payment_status, m.after.gender AS gender, m.after.user_level AS user_level, c.city_id,
       l.sku_id, skus.sku_name, category3_id, category3_name, tm_id, tm_name, l.sku_num, l.order_price,
       l.split_total_amount AS pay_amount
FROM (SELECT DISTINCT * FROM trade_lines) AS l JOIN h ON h.id = l.order_id JOIN m ON m.user_id = h.user_id
JOIN skus ON skus.id = l.sku_id LEFT JOIN c ON c.user_id = h.user_id
