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
t AS (SELECT DISTINCT period, mid, ts FROM pv),
n AS (SELECT a.period, a.mid, a.ts, min(b.ts) AS nts FROM t a JOIN t b ON b.period = a.period AND b.mid = a.mid AND b.ts > a.ts
      GROUP BY 1, 2, 3),
pairs AS (SELECT x.period, x.page_id AS from_page, y.page_id AS to_page, n.nts - n.ts AS gap
          FROM n JOIN pv x ON x.period = n.period AND x.mid = n.mid AND x.ts = n.ts
                 JOIN pv y ON y.period = n.period AND y.mid = n.mid AND y.ts = n.nts),
last AS (SELECT period, mid, max(ts) AS lts FROM pv GROUP BY 1, 2),
pp AS (SELECT pv.period, count(DISTINCT (pv.mid, pv.page_id)) AS P FROM pv JOIN last l ON l.period = pv.period AND l.mid = pv.mid
       WHERE pv.ts < l.lts GROUP BY 1)
SELECT pairs.period, from_page, to_page, count(*) AS transition_count,
       ((sum(gap) + 5 * count(*)) // (10 * count(*))) / 100.0 AS avg_gap_seconds,
       round(CAST(count(*) AS DECIMAL(30,6)) * 100 / max(pp.P), 2) AS transition_pct
FROM pairs JOIN pp ON pp.period = pairs.period GROUP BY 1, 2, 3
