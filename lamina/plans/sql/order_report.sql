WITH placed AS (
    SELECT after.id AS wid, arg_min_null(after.amount, ts) AS amount,
           DATE '1970-01-01' + CAST(floor((min(ts) + 28800000) / 86400000) AS INTEGER) AS day
    FROM waybill_log WHERE op = 'c' AND after.id IS NOT NULL GROUP BY 1),
w AS (SELECT * FROM (VALUES (1), (7), (30)) t(n))
SELECT w.n AS window_days, count(p.wid) AS order_count, coalesce(sum(p.amount), 0) AS order_amount
FROM w LEFT JOIN placed p ON p.day BETWEEN DATE '2024-04-14' - (w.n - 1) AND DATE '2024-04-14'
GROUP BY w.n
