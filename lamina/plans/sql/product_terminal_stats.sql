WITH t AS (SELECT DISTINCT * FROM store_log WHERE kind = 'traffic' AND sku_id IN (SELECT id FROM skus)),
p AS (SELECT * FROM (VALUES ('day', 1), ('7d', 7), ('30d', 30)) x(period, n)),
d AS (SELECT sku_id, terminal_type, CAST(stat_day AS DATE) AS day, sum(coalesce(visitor_count, 0)) AS v,
             sum(coalesce(detail_visitor_count, 0)) AS dv, sum(coalesce(pv, 0)) AS pv, sum(coalesce(add_cart_count, 0)) AS c,
             avg(CAST(greatest(coalesce(avg_stay_time, 0), 0) AS DOUBLE)) AS stay,
             avg(CAST(least(greatest(coalesce(bounce_rate, 0), 0), 1) AS DOUBLE)) AS bounce
      FROM t GROUP BY 1, 2, 3)
SELECT period, sku_id, terminal_type, (SELECT sku_name FROM skus WHERE id = sku_id) AS sku_name,
       CAST(sum(v) AS BIGINT) AS visitor_count, CAST(sum(dv) AS BIGINT) AS detail_visitor_count,
       CAST(sum(pv) AS BIGINT) AS view_count, CAST(sum(c) AS BIGINT) AS cart_add_count,
       avg(stay) AS avg_stay_seconds, avg(bounce) AS avg_bounce_rate
FROM p JOIN d ON d.day BETWEEN DATE '2024-04-14' - (p.n - 1) AND DATE '2024-04-14' GROUP BY 1, 2, 3
