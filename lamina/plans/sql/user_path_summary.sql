WITH lines AS (SELECT DISTINCT log FROM app_log WHERE json_valid(log)),
v AS (
    SELECT log, CAST(json_extract(log, '$.ts') AS BIGINT) AS ts, json_extract_string(log, '$.common.mid') AS mid,
           lower(split_part(json_extract_string(log, '$.common.os'), ' ', 1)) AS device,
           json_extract_string(log, '$.page.page_id') AS page, CAST(json_extract(log, '$.page.during_time') AS BIGINT) AS dur
    FROM lines WHERE json_extract_string(log, '$.page.page_id') IS NOT NULL)
SELECT DATE '1970-01-01' + CAST(floor((ts + 28800000) / 86400000) AS INTEGER) AS view_day, mid, device,
       count(*) AS view_count, arg_min_null(page, (ts, log)) AS first_page, arg_max_null(page, (ts, log)) AS last_page,
       CAST(sum(coalesce(dur, 0)) AS DECIMAL(24,0)) / 1000 AS total_stay_seconds
FROM v GROUP BY 1, 2, 3
