WITH h AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY operate_time DESC NULLS LAST, ds DESC) AS rn
        FROM (SELECT DISTINCT * FROM trade_orders)) WHERE rn = 1),
l AS (SELECT DISTINCT * FROM trade_lines),
ol AS (SELECT l.*, h.user_id, h.province_id, h.payment_status, h.payment_type, h.callback_time,
              CAST(l.create_time + INTERVAL 8 HOUR AS DATE) AS order_day
       FROM l JOIN h ON h.id = l.order_id)
SELECT order_day, province_id, count(DISTINCT order_id) AS order_count, sum(sku_num * order_price) AS original_amount,
       sum(coalesce(split_activity_amount, 0)) AS activity_amount, sum(coalesce(split_coupon_amount, 0)) AS coupon_amount,
       sum(split_total_amount) AS final_amount
FROM ol GROUP BY 1, 2
