WITH ev AS (
    SELECT CASE WHEN before.status = '60020' THEN 'p' ELSE 'd' END AS stage, after.id AS wid,
           arg_min_null(after, ts) AS a, DATE '1970-01-01' + CAST(floor((min(ts) + 28800000) / 86400000) AS INTEGER) AS day
    FROM waybill_log
    WHERE ((before.status = '60020' AND after.status = '60030') OR (before.status = '60060' AND after.status = '60070'))
      AND after.id IS NOT NULL
    GROUP BY 1, 2),
k AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY TRY_CAST(update_time AS TIMESTAMP) DESC NULLS LAST,
            TRY_CAST(status AS BIGINT) DESC NULLS LAST, TRY_CAST(create_time AS TIMESTAMP) DESC NULLS LAST, dt DESC,
            order_id DESC NULLS LAST, org_id DESC NULLS LAST, status DESC NULLS LAST, inbound_time DESC NULLS LAST,
            inbound_emp_id DESC NULLS LAST, sort_time DESC NULLS LAST, sorter_emp_id DESC NULLS LAST,
            outbound_time DESC NULLS LAST, outbound_emp_id DESC NULLS LAST) AS rn
        FROM (SELECT DISTINCT * FROM depot_scans WHERE is_deleted = '0')) WHERE rn = 1 AND sort_time IS NOT NULL),
o AS (SELECT * FROM organs),
oc AS (SELECT o.id, CASE WHEN o.org_level = 1 THEN o.region_id ELSE r.parent_id END AS city_id
       FROM o LEFT JOIN regions r ON r.id = o.region_id),
op AS (SELECT oc.id, oc.city_id FROM oc),
w AS (SELECT * FROM (VALUES (1), (7), (30)) x(n)),
p AS (SELECT w.n, TRY_CAST(a.sender_city_id AS BIGINT) AS city_id, count(*) AS pickup_count,
             sum(a.amount) AS pickup_amount
      FROM w JOIN ev ON ev.stage = 'p' AND ev.day BETWEEN DATE '2024-04-14' - (w.n - 1) AND DATE '2024-04-14' GROUP BY 1, 2),
d AS (SELECT w.n, TRY_CAST(a.receiver_city_id AS BIGINT) AS city_id, count(*) AS deliver_count
      FROM w JOIN ev ON ev.stage = 'd' AND ev.day BETWEEN DATE '2024-04-14' - (w.n - 1) AND DATE '2024-04-14' GROUP BY 1, 2),
s AS (SELECT w.n, op.city_id, count(*) AS sort_count
      FROM w JOIN k ON DATE '1970-01-01' + CAST(floor((CAST(k.sort_time AS BIGINT) + 28800000) / 86400000) AS INTEGER)
                       BETWEEN DATE '2024-04-14' - (w.n - 1) AND DATE '2024-04-14'
      JOIN op ON op.id = k.org_id GROUP BY 1, 2),
keys AS (SELECT n, city_id FROM p UNION SELECT n, city_id FROM d UNION SELECT n, city_id FROM s)
SELECT keys.n AS window_days, keys.city_id, p.pickup_count, p.pickup_amount, d.deliver_count, s.sort_count
FROM keys
LEFT JOIN p ON p.n = keys.n AND p.city_id IS NOT DISTINCT FROM keys.city_id
LEFT JOIN d ON d.n = keys.n AND d.city_id IS NOT DISTINCT FROM keys.city_id
LEFT JOIN s ON s.n = keys.n AND s.city_id IS NOT DISTINCT FROM keys.city_id
