WITH ev AS (
    SELECT after.id AS wid, arg_min_null(after.amount, ts) AS amount, min(ts) AS ts
    FROM waybill_log WHERE before.status = '60040' AND after.status = '60050' AND after.id IS NOT NULL
    GROUP BY 1)
SELECT DATE '1970-01-01' + CAST(floor((ts + 28800000) / 86400000) AS INTEGER) AS dispatch_day,
       count(*) AS dispatch_count, sum(amount) AS dispatch_amount
FROM ev GROUP BY 1
