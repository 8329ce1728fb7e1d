WITH h AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY operate_time DESC NULLS LAST, ds DESC) AS rn
        FROM (SELECT DISTINCT * FROM trade_orders)) WHERE rn = 1),
l AS (SELECT DISTINCT * FROM trade_lines)
SELECT l.id AS line_id, l.order_id, h.user_id, h.province_id, l.sku_id, l.activity_id, l.coupon_id,
       l.create_time AS order_time, CAST(l.create_time + INTERVAL 8 HOUR AS DATE) AS order_day, l.sku_num,
       l.sku_num * l.order_price AS original_amount, coalesce(l.split_activity_amount, 0) AS activity_amount,
       coalesce(l.split_coupon_amount, 0) AS coupon_amount, l.split_total_amount AS final_amount
FROM l JOIN h ON h.id = l.order_id
