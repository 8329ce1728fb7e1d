WITH ev AS (
    SELECT after.id AS wid, min(ts) AS ts, arg_min_null(after, ts) AS a
    FROM waybill_log WHERE before.status = '60060' AND after.status = '60070' AND after.id IS NOT NULL GROUP BY 1),
st AS (SELECT id, org_name, region_id FROM organs WHERE is_deleted = '0' AND org_level = 2),
w AS (SELECT * FROM (VALUES (7), (30)) t(n))
SELECT w.n AS window_days, st.id AS org_id, max(st.org_name) AS org_name, count(*) AS deliver_count
FROM w JOIN ev ON DATE '1970-01-01' + CAST(floor((ev.ts + 28800000) / 86400000) AS INTEGER)
                  BETWEEN DATE '2024-04-14' - (w.n - 1) AND DATE '2024-04-14'
JOIN st ON st.region_id = TRY_CAST(ev.a.receiver_district_id AS BIGINT)
GROUP BY w.n, st.id
