WITH h AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY operate_time DESC NULLS LAST, ds DESC) AS rn
        FROM (SELECT DISTINCT * FROM trade_orders)) WHERE rn = 1),
l AS (SELECT DISTINCT * FROM trade_lines),
ol AS (SELECT l.*, h.user_id, h.province_id, h.payment_status, h.payment_type, h.callback_time,
              CAST(l.create_time + INTERVAL 8 HOUR AS DATE) AS order_day
       FROM l JOIN h ON h.id = l.order_id),
w AS (SELECT * FROM (VALUES (1), (7), (30)) x(n)),
f AS (SELECT user_id, min(order_day) AS d FROM ol GROUP BY user_id)
SELECT w.n AS window_days, count(f.user_id) AS new_order_user_count
FROM w LEFT JOIN f ON f.d BETWEEN DATE '2024-04-14' - (w.n - 1) AND DATE '2024-04-14' GROUP BY w.n
