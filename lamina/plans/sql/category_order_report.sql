WITH h AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY operate_time DESC NULLS LAST, ds DESC) AS rn
        FROM (SELECT DISTINCT * FROM trade_orders)) WHERE rn = 1),
l AS (SELECT DISTINCT * FROM trade_lines),
ol AS (SELECT l.*, h.user_id, h.province_id, h.payment_status, h.payment_type, h.callback_time,
              CAST(l.create_time + INTERVAL 8 HOUR AS DATE) AS order_day
       FROM l JOIN h ON h.id = l.order_id),
w AS (SELECT * FROM (VALUES (1), (7), (30)) x(n)),
names AS (SELECT category3_id, max(category1_id) AS category1_id, max(category1_name) AS category1_name,
                 max(category2_id) AS category2_id, max(category2_name) AS category2_name, max(category3_name) AS category3_name
          FROM skus GROUP BY category3_id),
x AS (SELECT ol.*, n.category1_id, n.category1_name, n.category2_id, n.category2_name, s.category3_id, n.category3_name
      FROM ol JOIN skus s ON s.id = ol.sku_id LEFT JOIN names n ON n.category3_id = s.category3_id WHERE ol.order_day BETWEEN DATE '2024-03-16' AND DATE '2024-04-14'),
g AS (SELECT w.n, category1_id, category1_name, category2_id, category2_name, category3_id, category3_name,
             count(x.id) FILTER (WHERE x.order_day >= DATE '2024-04-14' - (w.n - 1)) AS order_line_count,
             count(DISTINCT x.user_id) FILTER (WHERE x.order_day >= DATE '2024-04-14' - (w.n - 1)) AS buyer_count
      FROM w, x GROUP BY ALL)
SELECT n AS window_days, category1_id, category1_name, category2_id, category2_name, category3_id, category3_name,
       order_line_count, buyer_count FROM g WHERE n <> 1 OR order_line_count > 0
