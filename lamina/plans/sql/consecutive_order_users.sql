WITH h AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY operate_time DESC NULLS LAST, ds DESC) AS rn
        FROM (SELECT DISTINCT * FROM trade_orders)) WHERE rn = 1),
l AS (SELECT DISTINCT * FROM trade_lines),
ol AS (SELECT l.*, h.user_id, h.province_id, h.payment_status, h.payment_type, h.callback_time,
              CAST(l.create_time + INTERVAL 8 HOUR AS DATE) AS order_day
       FROM l JOIN h ON h.id = l.order_id),
d AS (SELECT DISTINCT user_id, order_day FROM ol WHERE order_day BETWEEN DATE '2024-04-08' AND DATE '2024-04-14')
SELECT DATE '2024-04-14' AS report_day, count(DISTINCT a.user_id) AS user_count
FROM d a JOIN d b ON b.user_id = a.user_id AND b.order_day = a.order_day + 1
         JOIN d c ON c.user_id = a.user_id AND c.order_day = a.order_day + 2
