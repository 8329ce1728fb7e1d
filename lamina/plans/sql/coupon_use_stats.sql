WITH u AS (
    SELECT DISTINCT * FROM retail_log
    WHERE kind = 'coupon' AND coupon_id IS NOT NULL AND CAST(used_time + INTERVAL 8 HOUR AS DATE) = DATE '2024-04-14'),
l AS (SELECT * FROM u QUALIFY row_number() OVER (PARTITION BY coupon_id ORDER BY id DESC, coupon_name DESC NULLS LAST) = 1)
SELECT l.coupon_id, l.coupon_name, l.coupon_type,
       CASE l.coupon_type WHEN '3201' THEN '满' || condition_amount || '元减' || benefit_amount || '元'
            WHEN '3202' THEN '满' || condition_num || '件打' || benefit_discount || ' 折'
            WHEN '3203' THEN '减' || benefit_amount || '元' END AS benefit_rule,
       (SELECT count(DISTINCT id) FROM u WHERE u.coupon_id = l.coupon_id) AS use_count,
       (SELECT count(DISTINCT user_id) FROM u WHERE u.coupon_id = l.coupon_id) AS user_count
FROM l
