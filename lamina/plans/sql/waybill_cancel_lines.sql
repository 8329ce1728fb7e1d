WITH ev AS (
    SELECT after.id AS wid, min(ts) AS ts, arg_min_null(after, ts) AS a
    FROM waybill_log WHERE after.status = '60999' AND before.status IS DISTINCT FROM '60999' AND after.id IS NOT NULL GROUP BY 1),
c AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY TRY_CAST(update_time AS TIMESTAMP) DESC NULLS LAST, TRY_CAST(create_time AS TIMESTAMP) DESC NULLS LAST, dt DESC) AS rn
        FROM (SELECT DISTINCT * FROM cargo_lines WHERE is_deleted = '0')) WHERE rn = 1)
SELECT c.id AS cargo_id, ev.wid AS waybill_id, c.cargo_type, cb.name AS cargo_type_name, c.weight,
       ev.a.order_no, ev.a.sender_district_id, ev.a.receiver_district_id,
       CASE WHEN ev.a.sender_name IS NULL THEN NULL ELSE substring(ev.a.sender_name, 1, 1) || '*' END AS sender_name_masked,
       CASE WHEN ev.a.receiver_name IS NULL THEN NULL ELSE substring(ev.a.receiver_name, 1, 1) || '*' END AS receiver_name_masked,
       ev.a.amount, epoch_ms(ev.ts) AS event_time,
       DATE '1970-01-01' + CAST(floor((ev.ts + 28800000) / 86400000) AS INTEGER) AS event_day
FROM c JOIN ev ON TRY_CAST(c.order_id AS BIGINT) = ev.wid
LEFT JOIN code_book cb ON cb.dict_code = c.cargo_type
