WITH h AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY operate_time DESC NULLS LAST, ds DESC) AS rn
        FROM (SELECT DISTINCT * FROM trade_orders)) WHERE rn = 1),
l AS (SELECT DISTINCT * FROM trade_lines),
ol AS (SELECT l.*, h.user_id, h.province_id, h.payment_status, h.payment_type, h.callback_time,
              CAST(l.create_time + INTERVAL 8 HOUR AS DATE) AS order_day
       FROM l JOIN h ON h.id = l.order_id),
w AS (SELECT * FROM (VALUES (1), (7), (30)) x(n)),
x AS (SELECT ol.*, s.tm_id, s.tm_name FROM ol JOIN skus s ON s.id = ol.sku_id
      WHERE ol.order_day BETWEEN DATE '2024-03-16' AND DATE '2024-04-14'),
b AS (SELECT DISTINCT tm_id, (SELECT max(tm_name) FROM skus WHERE skus.tm_id = x.tm_id) AS tm_name FROM x),
g AS (SELECT w.n, b.tm_id, b.tm_name,
             count(x.id) FILTER (WHERE x.order_day >= DATE '2024-04-14' - (w.n - 1)) AS order_line_count,
             count(DISTINCT x.user_id) FILTER (WHERE x.order_day >= DATE '2024-04-14' - (w.n - 1)) AS buyer_count
      FROM w, b JOIN x ON x.tm_id = b.tm_id GROUP BY 1, 2, 3)
SELECT n AS window_days, tm_id, tm_name, order_line_count, buyer_count FROM g WHERE n <> 1 OR order_line_count > 0
