WITH h AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY operate_time DESC NULLS LAST, ds DESC) AS rn
        FROM (SELECT DISTINCT * FROM trade_orders)) WHERE rn = 1),
l AS (SELECT DISTINCT * FROM trade_lines),
p AS (
    SELECT l.sku_id, l.split_total_amount AS amt, CAST(h.callback_time + INTERVAL 8 HOUR AS DATE) AS day
    FROM l JOIN h ON h.id = l.order_id WHERE h.payment_status = '1602' AND h.callback_time IS NOT NULL),
a AS (
    SELECT sku_id,
           coalesce(sum(amt) FILTER (WHERE day = DATE '2024-04-14'), 0) AS a1,
           coalesce(sum(amt) FILTER (WHERE day BETWEEN DATE '2024-04-08' AND DATE '2024-04-14'), 0) AS a7,
           coalesce(sum(amt) FILTER (WHERE day BETWEEN DATE '2024-03-16' AND DATE '2024-04-14'), 0) AS a30,
           count(*) FILTER (WHERE day BETWEEN DATE '2024-03-16' AND DATE '2024-04-14') AS n30
    FROM p GROUP BY sku_id)
SELECT sku_id, a1 AS pay_amount_1d, a7 AS pay_amount_7d, a30 AS pay_amount_30d,
       CAST(rank() OVER (ORDER BY a1 DESC) AS INTEGER) AS rank_1d,
       CAST(rank() OVER (ORDER BY a7 DESC) AS INTEGER) AS rank_7d,
       CAST(rank() OVER (ORDER BY a30 DESC) AS INTEGER) AS rank_30d
FROM a WHERE n30 > 0
