WITH k AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY TRY_CAST(update_time AS TIMESTAMP) DESC NULLS LAST,
            TRY_CAST(status AS BIGINT) DESC NULLS LAST, TRY_CAST(create_time AS TIMESTAMP) DESC NULLS LAST, dt DESC,
            order_id DESC NULLS LAST, org_id DESC NULLS LAST, status DESC NULLS LAST, inbound_time DESC NULLS LAST,
            inbound_emp_id DESC NULLS LAST, sort_time DESC NULLS LAST, sorter_emp_id DESC NULLS LAST,
            outbound_time DESC NULLS LAST, outbound_emp_id DESC NULLS LAST) AS rn
        FROM (SELECT DISTINCT * FROM depot_scans WHERE is_deleted = '0')) WHERE rn = 1 AND sort_time IS NOT NULL),
o AS (SELECT * FROM organs WHERE is_deleted = '0'),
oc AS (
    SELECT o.id, o.org_name, o.org_level, CASE WHEN o.org_level = 1 THEN o.region_id ELSE r.parent_id END AS city_id
    FROM o LEFT JOIN regions r ON r.id = o.region_id)
SELECT DATE '1970-01-01' + CAST(floor((CAST(k.sort_time AS BIGINT) + 28800000) / 86400000) AS INTEGER) AS sort_day,
       oc.id AS org_id, oc.org_name, oc.org_level, oc.city_id, c.name AS city_name, c.parent_id AS province_id,
       p.name AS province_name, count(*) AS sort_count
FROM k JOIN oc ON oc.id = k.org_id
LEFT JOIN regions c ON c.id = oc.city_id
LEFT JOIN regions p ON p.id = c.parent_id
GROUP BY ALL
