WITH l AS (SELECT * FROM waybill_log WHERE ts < epoch_ms(TIMESTAMP '2024-04-14 16:00:00') AND coalesce(after.id, before.id) IS NOT NULL),
r AS (
    SELECT coalesce(after.id, before.id) AS wid, op, after, ts,
           row_number() OVER (PARTITION BY coalesce(after.id, before.id)
                              ORDER BY ts DESC, (op = 'd') DESC, TRY_CAST(after.status AS BIGINT) DESC NULLS LAST) AS rn
    FROM l),
s AS (SELECT wid, after FROM r WHERE rn = 1 AND op <> 'd'),
i AS (SELECT coalesce(after.id, before.id) AS wid, min(ts) FILTER (WHERE op = 'c') AS its,
             min(ts) FILTER (WHERE after.status IN ('60080', '60999')) AS cts FROM l GROUP BY 1),
c AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY TRY_CAST(update_time AS TIMESTAMP) DESC NULLS LAST,
                                     TRY_CAST(create_time AS TIMESTAMP) DESC NULLS LAST, dt DESC) AS rn
        FROM (SELECT DISTINCT * FROM cargo_lines WHERE is_deleted = '0')) WHERE rn = 1)
SELECT c.id AS cargo_id, s.wid AS waybill_id, s.after.status AS status, cb.name AS status_name,
       DATE '1970-01-01' + CAST(floor((i.its + 28800000) / 86400000) AS INTEGER) AS start_day,
       coalesce(DATE '1970-01-01' + CAST(floor((i.cts + 28800000) / 86400000) AS INTEGER), DATE '9999-12-31') AS end_day,
       s.after.amount AS amount
FROM c JOIN s ON TRY_CAST(c.order_id AS BIGINT) = s.wid JOIN i ON i.wid = s.wid
LEFT JOIN code_book cb ON cb.dict_code = s.after.status
