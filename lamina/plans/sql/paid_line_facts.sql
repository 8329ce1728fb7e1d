WITH h AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY operate_time DESC NULLS LAST, ds DESC) AS rn
        FROM (SELECT DISTINCT * FROM trade_orders)) WHERE rn = 1),
l AS (SELECT DISTINCT * FROM trade_lines),
ol AS (SELECT l.*, h.user_id, h.province_id, h.payment_status, h.payment_type, h.callback_time,
              CAST(l.create_time + INTERVAL 8 HOUR AS DATE) AS order_day
       FROM l JOIN h ON h.id = l.order_id)
SELECT id AS line_id, order_id, user_id, province_id, sku_id, payment_type, callback_time AS pay_time,
       CAST(callback_time + INTERVAL 8 HOUR AS DATE) AS pay_day, sku_num, sku_num * order_price AS original_amount,
       coalesce(split_activity_amount, 0) AS activity_amount, coalesce(split_coupon_amount, 0) AS coupon_amount,
       split_total_amount AS payment_amount
FROM ol WHERE payment_status = '1602' AND callback_time IS NOT NULL
