WITH placed AS (
    SELECT after.id AS wid, min(ts) AS ts, arg_min_null(after, ts) AS a
    FROM waybill_log WHERE op = 'c' AND after.id IS NOT NULL GROUP BY 1),
pairs AS (
    SELECT DISTINCT p.wid, c.cargo_type, p.a.amount AS amount, p.a.sender_district_id AS d, p.a.sender_city_id AS city,
           DATE '1970-01-01' + CAST(floor((p.ts + 28800000) / 86400000) AS INTEGER) AS day
    FROM placed p JOIN cargo_lines c ON TRY_CAST(c.order_id AS BIGINT) = p.wid WHERE c.is_deleted = '0'),
st AS (SELECT id, org_name, region_id FROM organs WHERE is_deleted = '0' AND org_level = 2)
SELECT p.day AS order_day, st.id AS org_id, max(st.org_name) AS org_name, max(p.city) AS sender_city_id,
       max(r.name) AS city_name, p.cargo_type, max(cb.name) AS cargo_type_name,
       count(*) AS order_count, sum(p.amount) AS order_amount
FROM pairs p JOIN st ON st.region_id = TRY_CAST(p.d AS BIGINT)
LEFT JOIN regions r ON r.id = TRY_CAST(p.city AS BIGINT)
LEFT JOIN code_book cb ON cb.dict_code = p.cargo_type
GROUP BY p.day, st.id, p.cargo_type
