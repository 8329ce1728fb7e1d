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
      FROM k GROUP BY ALL)
SELECT s.store_id, (SELECT arg_max(store_name, (behavior_time, store_name)) FROM k WHERE k.store_id = s.store_id) AS store_name,
       coalesce(sum(s.click_cnt), 0) AS total_click_cnt,
       coalesce(sum(s.click_uv), 0) AS total_click_uv,
       coalesce(sum(s.visit_cnt), 0) AS total_visit_cnt,
       coalesce(sum(s.visit_uv), 0) AS total_visit_uv,
       coalesce(sum(s.guide_pay_amt), 0) AS total_guide_pay_amt,
       coalesce(sum(s.click_cnt) FILTER (WHERE s.day BETWEEN DATE '2024-04-14' AND DATE '2024-04-14'), 0) AS day1_click_cnt,
       coalesce(sum(s.click_uv) FILTER (WHERE s.day BETWEEN DATE '2024-04-14' AND DATE '2024-04-14'), 0) AS day1_click_uv,
       coalesce(sum(s.visit_cnt) FILTER (WHERE s.day BETWEEN DATE '2024-04-14' AND DATE '2024-04-14'), 0) AS day1_visit_cnt,
       coalesce(sum(s.visit_uv) FILTER (WHERE s.day BETWEEN DATE '2024-04-14' AND DATE '2024-04-14'), 0) AS day1_visit_uv,
       coalesce(sum(s.guide_pay_amt) FILTER (WHERE s.day BETWEEN DATE '2024-04-14' AND DATE '2024-04-14'), 0) AS day1_guide_pay_amt,
       coalesce(sum(s.click_cnt) FILTER (WHERE s.day BETWEEN DATE '2024-04-08' AND DATE '2024-04-14'), 0) AS day7_click_cnt,
       coalesce(sum(s.click_uv) FILTER (WHERE s.day BETWEEN DATE '2024-04-08' AND DATE '2024-04-14'), 0) AS day7_click_uv,
       coalesce(sum(s.visit_cnt) FILTER (WHERE s.day BETWEEN DATE '2024-04-08' AND DATE '2024-04-14'), 0) AS day7_visit_cnt,
       coalesce(sum(s.visit_uv) FILTER (WHERE s.day BETWEEN DATE '2024-04-08' AND DATE '2024-04-14'), 0) AS day7_visit_uv,
       coalesce(sum(s.guide_pay_amt) FILTER (WHERE s.day BETWEEN DATE '2024-04-08' AND DATE '2024-04-14'), 0) AS day7_guide_pay_amt,
       coalesce(sum(s.click_cnt) FILTER (WHERE s.day BETWEEN DATE '2024-03-16' AND DATE '2024-04-14'), 0) AS day30_click_cnt,
       coalesce(sum(s.click_uv) FILTER (WHERE s.day BETWEEN DATE '2024-03-16' AND DATE '2024-04-14'), 0) AS day30_click_uv,
       coalesce(sum(s.visit_cnt) FILTER (WHERE s.day BETWEEN DATE '2024-03-16' AND DATE '2024-04-14'), 0) AS day30_visit_cnt,
       coalesce(sum(s.visit_uv) FILTER (WHERE s.day BETWEEN DATE '2024-03-16' AND DATE '2024-04-14'), 0) AS day30_visit_uv,
       coalesce(sum(s.guide_pay_amt) FILTER (WHERE s.day BETWEEN DATE '2024-03-16' AND DATE '2024-04-14'), 0) AS day30_guide_pay_amt
FROM s GROUP BY s.store_id
