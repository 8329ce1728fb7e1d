WITH h AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY operate_time DESC NULLS LAST, ds DESC) AS rn
        FROM (SELECT DISTINCT * FROM trade_orders)) WHERE rn = 1),
l AS (SELECT DISTINCT * FROM trade_lines)
SELECT CAST(l.create_time + INTERVAL 8 HOUR AS DATE) AS order_day, h.user_id, l.sku_id, max(s.sku_name) AS sku_name,
       max(s.tm_id) AS tm_id, max(s.tm_name) AS tm_name, max(s.category1_id) AS category1_id,
       max(s.category2_id) AS category2_id, max(s.category3_id) AS category3_id,
       count(*) AS order_line_count, sum(l.sku_num) AS order_num,
       sum(l.sku_num * l.order_price) AS original_amount, sum(coalesce(l.split_activity_amount, 0)) AS activity_amount,
       sum(coalesce(l.split_coupon_amount, 0)) AS coupon_amount, sum(l.split_total_amount) AS final_amount
FROM l JOIN h ON h.id = l.order_id JOIN skus s ON s.id = l.sku_id
GROUP BY 1, 2, 3
