WITH ev AS (
    SELECT after.id AS wid, arg_min_null(after.amount, ts) AS amount,
           DATE '1970-01-01' + CAST(floor((min(ts) + 28800000) / 86400000) AS INTEGER) AS day
    FROM waybill_log WHERE before.status = '60050' AND after.status = '60060' AND after.id IS NOT NULL GROUP BY 1)
SELECT DATE '2024-04-14' AS as_of_day, count(*) AS transfer_count_td, coalesce(sum(amount), 0) AS transfer_amount_td
FROM ev WHERE day <= DATE '2024-04-14'
