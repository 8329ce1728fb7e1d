WITH c AS (
    SELECT * FROM retail_log WHERE kind = 'cart'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY operate_time DESC NULLS LAST, is_ordered DESC NULLS LAST, sku_num DESC NULLS LAST) = 1),
u AS (SELECT sku_id, CAST(sum(coalesce(sku_num, 0)) AS BIGINT) AS cart_units FROM c WHERE is_ordered = '0' GROUP BY 1)
SELECT s.category1_id, s.category1_name, s.category2_id, s.category2_name, s.category3_id, s.category3_name,
       u.sku_id, s.sku_name, u.cart_units,
       CAST(rank() OVER (PARTITION BY s.category3_id ORDER BY u.cart_units DESC) AS INTEGER) AS sku_rank
FROM u JOIN skus s ON s.id = u.sku_id QUALIFY sku_rank <= 3
