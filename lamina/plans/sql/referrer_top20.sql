WITH lines AS (SELECT DISTINCT log FROM app_log WHERE json_valid(log)),
v AS (
    SELECT log, CAST(json_extract(log, '$.ts') AS BIGINT) AS ts,
           json_extract_string(log, '$.common.ar') AS ar, json_extract_string(log, '$.common.ba') AS ba,
           json_extract_string(log, '$.common.ch') AS ch, json_extract_string(log, '$.common.is_new') AS is_new,
           json_extract_string(log, '$.common.md') AS md, json_extract_string(log, '$.common.mid') AS mid,
           json_extract_string(log, '$.common.os') AS os, json_extract_string(log, '$.common.uid') AS uid,
           json_extract_string(log, '$.common.vc') AS vc, json_extract_string(log, '$.common.sid') AS sid,
           json_extract_string(log, '$.page.page_id') AS page_id, json_extract_string(log, '$.page.last_page_id') AS last_page_id,
           json_extract_string(log, '$.page.item') AS item, json_extract_string(log, '$.page.item_type') AS item_type,
           json_extract_string(log, '$.page.from_pos_id') AS from_pos_id, json_extract_string(log, '$.page.from_pos_seq') AS from_pos_seq,
           json_extract_string(log, '$.page.refer_id') AS refer_id, CAST(json_extract(log, '$.page.during_time') AS BIGINT) AS during_time,
           lower(split_part(json_extract_string(log, '$.common.os'), ' ', 1)) AS device,
           DATE '1970-01-01' + CAST(floor((CAST(json_extract(log, '$.ts') AS BIGINT) + 28800000) / 86400000) AS INTEGER) AS day
    FROM lines WHERE json_extract_string(log, '$.page.page_id') IS NOT NULL),
p AS (SELECT * FROM (VALUES ('day', DATE '2024-04-14', DATE '2024-04-14'), ('7day', DATE '2024-04-08', DATE '2024-04-14'),
                           ('30day', DATE '2024-03-16', DATE '2024-04-14'), ('month', DATE '2024-04-01', DATE '2024-04-14')) t(period, ps, pe)),
pv AS (SELECT p.*, v.* FROM p JOIN v ON v.day BETWEEN p.ps AND p.pe),
g AS (SELECT period, page_id, last_page_id AS referrer, count(*) AS refer_count FROM pv WHERE last_page_id IS NOT NULL GROUP BY 1, 2, 3),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY period, page_id ORDER BY refer_count DESC, referrer) AS INTEGER) AS refer_rank,
             sum(refer_count) OVER (PARTITION BY period, page_id) AS total FROM g)
SELECT period, page_id, referrer, refer_count, refer_rank, round(CAST(refer_count AS DECIMAL(30,6)) * 100 / total, 2) AS refer_pct
FROM r WHERE refer_rank <= 20
