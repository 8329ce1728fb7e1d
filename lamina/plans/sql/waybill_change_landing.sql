WITH d AS (SELECT DISTINCT * FROM waybill_log),
v AS (SELECT *, CASE WHEN op IN ('r', 'c', 'u') THEN after IS NOT NULL AND after.id IS NOT NULL
                     WHEN op = 'd' THEN before IS NOT NULL AND before.id IS NOT NULL ELSE false END AS valid FROM d)
SELECT CASE WHEN valid THEN coalesce(after.id, before.id) END AS waybill_id, op, after.status AS status,
       epoch_ms(ts) AS change_time, TRY_CAST(dt AS DATE) AS landing_day, valid
FROM v
