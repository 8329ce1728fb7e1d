WITH h AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY operate_time DESC NULLS LAST, ds DESC) AS rn
        FROM (SELECT DISTINCT * FROM trade_orders)) WHERE rn = 1),
p AS (
    SELECT CAST(trunc((epoch_ms(callback_time) - epoch_ms(create_time)) / 1000) AS BIGINT) AS s
    FROM h WHERE payment_status = '1602' AND CAST(callback_time + INTERVAL 8 HOUR AS DATE) = DATE '2024-04-14')
SELECT DATE '2024-04-14' AS report_day, count(*) AS order_count, CAST(trunc(avg(s)) AS BIGINT) AS avg_interval_seconds FROM p
