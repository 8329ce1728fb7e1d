WITH ev AS (
    SELECT before.status AS b, after.id AS wid, arg_min_null(after.amount, ts) AS amount,
           DATE '1970-01-01' + CAST(floor((min(ts) + 28800000) / 86400000) AS INTEGER) AS day
    FROM waybill_log
    WHERE ((before.status = '60040' AND after.status = '60050') OR (before.status = '60050' AND after.status = '60060'))
      AND after.id IS NOT NULL
    GROUP BY 1, 2)
SELECT DATE '2024-04-14' AS as_of_day,
       count(*) FILTER (WHERE b = '60040') - count(*) FILTER (WHERE b = '60050') AS in_transit_count,
       coalesce(sum(amount) FILTER (WHERE b = '60040'), 0) - coalesce(sum(amount) FILTER (WHERE b = '60050'), 0) AS in_transit_amount
FROM ev WHERE day <= DATE '2024-04-14'
