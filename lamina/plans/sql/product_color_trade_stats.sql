WITH p(period, first_day) AS (VALUES ('day', DATE '2024-04-14'), ('7d', DATE '2024-04-08'), ('30d', DATE '2024-03-16')),
g AS (SELECT period, sku_id, color, skus.sku_name, sum(greatest(coalesce(pay_amount, 0), 0)) AS pay_amount,
             sum(coalesce(pay_quantity, 0)) AS pay_quantity, sum(coalesce(pay_buyer_count, 0)) AS buyer_count
      FROM (SELECT DISTINCT * FROM store_log WHERE kind = 'color') AS l JOIN skus ON skus.id = l.sku_id
      JOIN p ON CAST(stat_day AS DATE) BETWEEN first_day AND DATE '2024-04-14' GROUP BY ALL)
SELECT period, sku_id, color, sku_name, pay_amount,
       round(CAST(100 * pay_amount AS DECIMAL(30,6)) / nullif(sum(pay_amount) OVER w, 0), 2) AS amount_percent, pay_quantity, buyer_count,
       round(CAST(100 * buyer_count AS DECIMAL(30,6)) / nullif(sum(buyer_count) OVER w, 0), 2) AS buyer_percent
FROM g WINDOW w AS (PARTITION BY period, sku_id)
