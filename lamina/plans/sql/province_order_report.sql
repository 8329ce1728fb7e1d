WITH h AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY operate_time DESC NULLS LAST, ds DESC) AS rn
        FROM (SELECT DISTINCT * FROM trade_orders)) WHERE rn = 1),
l AS (SELECT DISTINCT * FROM trade_lines),
ol AS (SELECT l.*, h.user_id, h.province_id, h.payment_status, h.payment_type, h.callback_time,
              CAST(l.create_time + INTERVAL 8 HOUR AS DATE) AS order_day
       FROM l JOIN h ON h.id = l.order_id),
w AS (SELECT * FROM (VALUES (1), (7), (30)) x(n))
SELECT w.n AS window_days, ol.province_id, max(r.name) AS province_name, count(DISTINCT ol.order_id) AS order_count,
       sum(ol.split_total_amount) AS order_total_amount
FROM w JOIN ol ON ol.order_day BETWEEN DATE '2024-04-14' - (w.n - 1) AND DATE '2024-04-14'
LEFT JOIN regions r ON r.id = ol.province_id
GROUP BY w.n, ol.province_id
