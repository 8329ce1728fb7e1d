WITH h AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY operate_time DESC NULLS LAST, ds DESC) AS rn
        FROM (SELECT DISTINCT * FROM trade_orders)) WHERE rn = 1),
l AS (SELECT DISTINCT * FROM trade_lines),
u AS (
    SELECT s.tm_id, max(s.tm_name) AS tm_name, l.sku_id, max(s.sku_name) AS sku_name, sum(l.sku_num) AS units
    FROM l JOIN h ON h.id = l.order_id JOIN skus s ON s.id = l.sku_id
    WHERE CAST(l.create_time + INTERVAL 8 HOUR AS DATE) BETWEEN DATE '2024-04-08' AND DATE '2024-04-14'
    GROUP BY s.tm_id, l.sku_id)
SELECT * FROM (
    SELECT tm_id, tm_name, sku_id, sku_name, units,
           CAST(1 + (SELECT count(*) FROM u u2 WHERE u2.tm_id = u.tm_id AND u2.units > u.units) AS INTEGER) AS sku_rank
    FROM u) WHERE sku_rank <= 3
