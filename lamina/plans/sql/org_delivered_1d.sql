WITH ev AS (
    SELECT after.id AS wid, min(ts) AS ts, arg_min_null(after, ts) AS a
    FROM waybill_log WHERE before.status = '60060' AND after.status = '60070' AND after.id IS NOT NULL GROUP BY 1),
st AS (SELECT id, org_name, region_id FROM organs WHERE is_deleted = '0' AND org_level = 2)
SELECT DATE '1970-01-01' + CAST(floor((ev.ts + 28800000) / 86400000) AS INTEGER) AS deliver_day,
       st.id AS org_id, max(st.org_name) AS org_name, max(c.id) AS city_id, max(c.name) AS city_name,
       max(pr.id) AS province_id, max(pr.name) AS province_name, count(*) AS deliver_count
FROM ev JOIN st ON st.region_id = TRY_CAST(ev.a.receiver_district_id AS BIGINT)
LEFT JOIN regions d ON d.id = st.region_id
LEFT JOIN regions c ON c.id = d.parent_id
LEFT JOIN regions pr ON pr.id = c.parent_id
GROUP BY 1, 2
