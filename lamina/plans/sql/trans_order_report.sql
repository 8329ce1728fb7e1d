WITH ev AS (
    SELECT CASE WHEN before.status = '60020' THEN 'p' ELSE 'd' END AS side, after.id AS wid,
           arg_min_null(after.amount, ts) AS amount,
           DATE '1970-01-01' + CAST(floor((min(ts) + 28800000) / 86400000) AS INTEGER) AS day
    FROM waybill_log
    WHERE (before.status = '60020' AND after.status = '60030') OR (before.status = '60040' AND after.status = '60050')
    GROUP BY 1, 2),
w AS (SELECT * FROM (VALUES (1), (7), (30)) t(n)),
agg AS (
    SELECT w.n, side, count(*) AS c, sum(amount) AS a
    FROM w JOIN ev ON ev.day BETWEEN DATE '2024-04-14' - (w.n - 1) AND DATE '2024-04-14'
    GROUP BY 1, 2)
SELECT w.n AS window_days, p.c AS pickup_count, p.a AS pickup_amount, d.c AS dispatch_count, d.a AS dispatch_amount
FROM w LEFT JOIN agg p ON p.n = w.n AND p.side = 'p' LEFT JOIN agg d ON d.n = w.n AND d.side = 'd'
