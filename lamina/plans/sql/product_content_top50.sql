WITH p(period, first_day) AS (VALUES ('day', DATE '2024-04-14'), ('7d', DATE '2024-04-08'), ('30d', DATE '2024-03-16')),
g AS (SELECT period, content_type, sku_id, skus.sku_name, sum(coalesce(click_count, 0)) AS click_count,
             sum(coalesce(collect_count, 0)) AS collect_count, sum(coalesce(add_cart_count, 0)) AS cart_add_count
      FROM (SELECT DISTINCT * FROM store_log WHERE kind = 'content') AS l JOIN skus ON skus.id = l.sku_id
      JOIN p ON CAST(stat_day AS DATE) BETWEEN first_day AND DATE '2024-04-14' GROUP BY ALL)
SELECT period, content_type, row_number() OVER (PARTITION BY period, content_type ORDER BY click_count DESC, sku_id) AS top_rank,
       sku_id, sku_name, click_count, collect_count, cart_add_count
FROM g QUALIFY top_rank <= 50
