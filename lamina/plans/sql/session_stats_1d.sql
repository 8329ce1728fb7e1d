WITH lines AS (SELECT DISTINCT log FROM app_log WHERE json_valid(log)),
v AS (
    SELECT log, CAST(json_extract(log, '$.ts') AS BIGINT) AS ts, json_extract_string(log, '$.common.sid') AS sid,
           json_extract_string(log, '$.common.mid') AS mid, json_extract_string(log, '$.common.ch') AS ch,
           json_extract_string(log, '$.common.ar') AS ar, json_extract_string(log, '$.common.is_new') AS is_new,
           json_extract_string(log, '$.common.vc') AS vc, CAST(json_extract(log, '$.page.during_time') AS BIGINT) AS dur
    FROM lines WHERE json_extract_string(log, '$.page.page_id') IS NOT NULL),
d AS (SELECT *, DATE '1970-01-01' + CAST(floor((ts + 28800000) / 86400000) AS INTEGER) AS day FROM v)
SELECT day AS view_day, sid AS session_id, arg_min_null(mid, (ts, log)) AS mid, arg_min_null(ch, (ts, log)) AS channel,
       arg_min_null(ar, (ts, log)) AS province_id, arg_min_null(is_new, (ts, log)) AS is_new, arg_min_null(vc, (ts, log)) AS version,
       count(*) AS page_count, sum(coalesce(dur, 0)) AS during_time_sum
FROM d GROUP BY 1, 2
