WITH f AS (
    SELECT sku_id, count(DISTINCT id) AS favor_count FROM retail_log
    WHERE kind = 'favourite' AND CAST(create_time + INTERVAL 8 HOUR AS DATE) = DATE '2024-04-14' GROUP BY 1)
SELECT s.tm_id, s.tm_name, f.sku_id, s.sku_name, f.favor_count,
       CAST(rank() OVER (PARTITION BY s.tm_id ORDER BY f.favor_count DESC) AS INTEGER) AS sku_rank
FROM f JOIN skus s ON s.id = f.sku_id QUALIFY sku_rank <= 3
