WITH placed AS (
    SELECT after.id AS wid, arg_min_null(after.amount, ts) AS amount, min(ts) AS ts
    FROM waybill_log WHERE op = 'c' AND after.id IS NOT NULL GROUP BY 1),
pairs AS (
    SELECT DISTINCT p.wid, c.cargo_type, p.amount,
           DATE '1970-01-01' + CAST(floor((p.ts + 28800000) / 86400000) AS INTEGER) AS day
    FROM placed p JOIN cargo_lines c ON TRY_CAST(c.order_id AS BIGINT) = p.wid
    WHERE c.is_deleted = '0'),
w AS (SELECT * FROM (VALUES (1), (7), (30)) t(n))
SELECT w.n AS window_days, p.cargo_type, max(cb.name) AS cargo_type_name,
       count(*) AS order_count, sum(p.amount) AS order_amount
FROM w JOIN pairs p ON p.day BETWEEN DATE '2024-04-14' - (w.n - 1) AND DATE '2024-04-14'
LEFT JOIN code_book cb ON cb.dict_code = p.cargo_type
GROUP BY w.n, p.cargo_type
