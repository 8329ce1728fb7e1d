WITH ev AS (
    SELECT after.id AS wid, arg_min_null(after.amount, ts) AS amount,
           DATE '1970-01-01' + CAST(floor((min(ts) + 28800000) / 86400000) AS INTEGER) AS day
    FROM waybill_log WHERE before.status = '60040' AND after.status = '60050' AND after.id IS NOT NULL GROUP BY 1),
days AS (SELECT CAST(d AS DATE) AS as_of_day FROM range(DATE '2024-03-01', DATE '2024-04-15', INTERVAL 1 DAY) r(d))
SELECT as_of_day, count(ev.wid) AS dispatch_count_td, coalesce(sum(ev.amount), 0) AS dispatch_amount_td
FROM days LEFT JOIN ev ON ev.day <= days.as_of_day
GROUP BY as_of_day
