WITH placed AS (
    SELECT after.id AS wid, arg_min_null(after.amount, ts) AS amount, min(ts) AS ts
    FROM waybill_log WHERE op = 'c' AND after.id IS NOT NULL GROUP BY 1),
pairs AS (
    SELECT DISTINCT p.wid, c.cargo_type, p.amount,
           DATE '1970-01-01' + CAST(floor((p.ts + 28800000) / 86400000) AS INTEGER) AS day
    FROM placed p JOIN cargo_lines c ON TRY_CAST(c.order_id AS BIGINT) = p.wid
    WHERE c.is_deleted = '0'),
w AS (SELECT * FROM (VALUES (1), (7), (30)) t(n)),
r AS (SELECT * FROM (VALUES (DATE '2024-04-12'), (DATE '2024-04-13'), (DATE '2024-04-14')) t(report_day))
SELECT r.report_day, w.n AS window_days, p.cargo_type, count(*) AS order_count, sum(p.amount) AS order_amount
FROM r, w JOIN pairs p ON p.day BETWEEN r.report_day - (w.n - 1) AND r.report_day
GROUP BY r.report_day, w.n, p.cargo_type
