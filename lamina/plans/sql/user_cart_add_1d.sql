WITH c AS (
    SELECT * FROM retail_log WHERE kind = 'cart'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY operate_time DESC NULLS LAST, is_ordered DESC NULLS LAST, sku_num DESC NULLS LAST) = 1)
SELECT CAST(create_time + INTERVAL 8 HOUR AS DATE) AS add_day, user_id, count(*) AS add_count,
       CAST(sum(coalesce(sku_num, 0)) AS BIGINT) AS unit_count
FROM c GROUP BY 1, 2
