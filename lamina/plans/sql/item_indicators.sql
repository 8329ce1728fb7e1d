WITH e AS (SELECT DISTINCT * FROM store_log WHERE kind = 'event' AND behavior_time IS NOT NULL),
k AS (SELECT *, CAST(behavior_time + INTERVAL 8 HOUR AS DATE) AS day, greatest(coalesce(guide_pay_amount, 0), 0) AS amount
      FROM e WHERE (item_id IS NULL AND item_name IS NULL) OR EXISTS (
          SELECT 1 FROM e AS i WHERE i.page_type = 'item' AND i.item_name IS NOT NULL
                                 AND i.store_id = e.store_id AND i.item_id = e.item_id)),
s AS (SELECT store_id, day, count(*) FILTER (WHERE behavior_type = 'click') AS click_cnt,
             count(DISTINCT user_id) FILTER (WHERE behavior_type = 'click') AS click_uv,
             count(*) FILTER (WHERE behavior_type = 'visit' AND page_type IN ('home', 'custom')) AS visit_cnt,
             count(DISTINCT user_id) FILTER (WHERE behavior_type = 'visit' AND page_type IN ('home', 'custom')) AS visit_uv,
             sum(amount) AS guide_pay_amt
      FROM k GROUP BY ALL),
i AS (SELECT store_id, item_id, day, count(*) FILTER (WHERE behavior_type = 'click') AS click_cnt,
             count(DISTINCT user_id) FILTER (WHERE behavior_type = 'click') AS click_uv,
             count(*) FILTER (WHERE behavior_type = 'visit') AS visit_cnt,
             count(DISTINCT user_id) FILTER (WHERE behavior_type = 'visit') AS visit_uv, sum(amount) AS guide_pay_amt
      FROM k WHERE page_type = 'item' AND item_id IS NOT NULL GROUP BY ALL)
SELECT i.store_id, i.item_id,
       coalesce(sum(i.click_cnt), 0) AS total_click_cnt,
       coalesce(sum(i.click_uv), 0) AS total_click_uv,
       coalesce(sum(i.visit_cnt), 0) AS total_visit_cnt,
       coalesce(sum(i.visit_uv), 0) AS total_visit_uv,
       coalesce(sum(i.guide_pay_amt), 0) AS total_guide_pay_amt,
       coalesce(sum(i.click_cnt) FILTER (WHERE i.day BETWEEN DATE '2024-04-14' AND DATE '2024-04-14'), 0) AS day1_click_cnt,
       coalesce(sum(i.click_uv) FILTER (WHERE i.day BETWEEN DATE '2024-04-14' AND DATE '2024-04-14'), 0) AS day1_click_uv,
       coalesce(sum(i.visit_cnt) FILTER (WHERE i.day BETWEEN DATE '2024-04-14' AND DATE '2024-04-14'), 0) AS day1_visit_cnt,
       coalesce(sum(i.visit_uv) FILTER (WHERE i.day BETWEEN DATE '2024-04-14' AND DATE '2024-04-14'), 0) AS day1_visit_uv,
       coalesce(sum(i.guide_pay_amt) FILTER (WHERE i.day BETWEEN DATE '2024-04-14' AND DATE '2024-04-14'), 0) AS day1_guide_pay_amt,
       coalesce(sum(i.click_cnt) FILTER (WHERE i.day BETWEEN DATE '2024-04-08' AND DATE '2024-04-14'), 0) AS day7_click_cnt,
       coalesce(sum(i.click_uv) FILTER (WHERE i.day BETWEEN DATE '2024-04-08' AND DATE '2024-04-14'), 0) AS day7_click_uv,
       coalesce(sum(i.visit_cnt) FILTER (WHERE i.day BETWEEN DATE '2024-04-08' AND DATE '2024-04-14'), 0) AS day7_visit_cnt,
       coalesce(sum(i.visit_uv) FILTER (WHERE i.day BETWEEN DATE '2024-04-08' AND DATE '2024-04-14'), 0) AS day7_visit_uv,
       coalesce(sum(i.guide_pay_amt) FILTER (WHERE i.day BETWEEN DATE '2024-04-08' AND DATE '2024-04-14'), 0) AS day7_guide_pay_amt,
       coalesce(sum(i.click_cnt) FILTER (WHERE i.day BETWEEN DATE '2024-03-16' AND DATE '2024-04-14'), 0) AS day30_click_cnt,
       coalesce(sum(i.click_uv) FILTER (WHERE i.day BETWEEN DATE '2024-03-16' AND DATE '2024-04-14'), 0) AS day30_click_uv,
       coalesce(sum(i.visit_cnt) FILTER (WHERE i.day BETWEEN DATE '2024-03-16' AND DATE '2024-04-14'), 0) AS day30_visit_cnt,
       coalesce(sum(i.visit_uv) FILTER (WHERE i.day BETWEEN DATE '2024-03-16' AND DATE '2024-04-14'), 0) AS day30_visit_uv,
       coalesce(sum(i.guide_pay_amt) FILTER (WHERE i.day BETWEEN DATE '2024-03-16' AND DATE '2024-04-14'), 0) AS day30_guide_pay_amt,
       round(CAST(100 * sum(i.click_cnt) AS DECIMAL(30,6)) / nullif(sum(s.click_cnt), 0), 2) AS click_ratio,
       round(CAST(100 * sum(i.visit_cnt) AS DECIMAL(30,6)) / nullif(sum(s.visit_cnt), 0), 2) AS visit_ratio,
       round(CAST(100 * sum(i.guide_pay_amt) AS DECIMAL(30,6)) / nullif(sum(s.guide_pay_amt), 0), 2) AS pay_ratio
FROM i JOIN s USING (store_id, day) GROUP BY i.store_id, i.item_id
