WITH h AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY operate_time DESC NULLS LAST, ds DESC) AS rn
        FROM (SELECT DISTINCT * FROM trade_orders)) WHERE rn = 1)
SELECT id AS order_id, user_id, province_id, create_time AS order_time,
       CASE WHEN payment_status = '1602' THEN callback_time END AS pay_time,
       CASE WHEN order_status = '1004' THEN finish_time END AS finish_time,
       original_total_amount AS original_amount, activity_reduce_amount, coalesce(coupon_reduce_amount, 0) AS coupon_reduce_amount,
       total_amount, CASE WHEN payment_status = '1602' AND callback_time IS NOT NULL THEN total_amount END AS payment_amount,
       coalesce(CASE WHEN order_status = '1004' THEN CAST(finish_time + INTERVAL 8 HOUR AS DATE) END, DATE '9999-12-31') AS partition_day
FROM h
