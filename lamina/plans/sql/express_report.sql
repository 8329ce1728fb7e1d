WITH ev AS (
    SELECT after.id AS wid, DATE '1970-01-01' + CAST(floor((min(ts) + 28800000) / 86400000) AS INTEGER) AS day
    FROM waybill_log WHERE before.status = '60060' AND after.status = '60070' AND after.id IS NOT NULL GROUP BY 1),
k AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY TRY_CAST(update_time AS TIMESTAMP) DESC NULLS LAST,
            TRY_CAST(status AS BIGINT) DESC NULLS LAST, TRY_CAST(create_time AS TIMESTAMP) DESC NULLS LAST, dt DESC,
            order_id DESC NULLS LAST, org_id DESC NULLS LAST, status DESC NULLS LAST, inbound_time DESC NULLS LAST,
            inbound_emp_id DESC NULLS LAST, sort_time DESC NULLS LAST, sorter_emp_id DESC NULLS LAST,
            outbound_time DESC NULLS LAST, outbound_emp_id DESC NULLS LAST) AS rn
        FROM (SELECT DISTINCT * FROM depot_scans WHERE is_deleted = '0')) WHERE rn = 1 AND sort_time IS NOT NULL),
s AS (SELECT DATE '1970-01-01' + CAST(floor((CAST(sort_time AS BIGINT) + 28800000) / 86400000) AS INTEGER) AS day FROM k),
w AS (SELECT * FROM (VALUES (1), (7), (30)) x(n))
SELECT w.n AS window_days,
       (SELECT count(*) FROM ev WHERE ev.day BETWEEN DATE '2024-04-14' - (w.n - 1) AND DATE '2024-04-14') AS deliver_count,
       (SELECT count(*) FROM s WHERE s.day BETWEEN DATE '2024-04-14' - (w.n - 1) AND DATE '2024-04-14') AS sort_count
FROM w
