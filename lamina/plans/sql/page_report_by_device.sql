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
sc AS (SELECT *, false AS alld, device AS dkey FROM pv UNION ALL SELECT *, true AS alld, NULL AS dkey FROM pv),
single AS (SELECT period, alld, dkey, mid, min(page_id) = max(page_id) AS single FROM sc GROUP BY ALL),
g AS (SELECT sc.period, sc.page_id, sc.dkey AS device, min(sc.ps) AS period_start, min(sc.pe) AS period_end,
             count(*) AS view_count, count(DISTINCT sc.mid) AS visitor_count,
             ((sum(sc.during_time) + 5 * count(sc.during_time)) // nullif(10 * count(sc.during_time), 0)) / 100.0 AS avg_stay_seconds,
             count(*) FILTER (WHERE sc.last_page_id IS NULL) AS entry_count,
             count(DISTINCT sc.mid) FILTER (WHERE si.single) AS bouncers
      FROM sc JOIN single si ON si.period = sc.period AND si.alld = sc.alld
                             AND si.dkey IS NOT DISTINCT FROM sc.dkey AND si.mid IS NOT DISTINCT FROM sc.mid
      GROUP BY sc.period, sc.page_id, sc.alld, sc.dkey)
SELECT period, page_id, device, period_start, period_end, view_count, visitor_count, avg_stay_seconds, entry_count,
       round(CAST(entry_count AS DECIMAL(30,6)) * 100 / view_count, 2) AS entry_rate,
       round(CAST(bouncers AS DECIMAL(30,6)) * 100 / visitor_count, 2) AS bounce_rate
FROM g
