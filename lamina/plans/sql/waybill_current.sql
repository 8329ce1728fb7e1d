WITH r AS (
    SELECT coalesce(after.id, before.id) AS wid, op, after, ts,
           row_number() OVER (PARTITION BY coalesce(after.id, before.id)
                              ORDER BY ts DESC, (op = 'd') DESC, TRY_CAST(after.status AS BIGINT) DESC NULLS LAST) AS rn
    FROM waybill_log WHERE coalesce(after.id, before.id) IS NOT NULL)
SELECT wid AS waybill_id, after.order_no, after.status, after.user_id, after.sender_district_id,
       after.receiver_district_id, after.cargo_num, after.amount, after.create_time, after.update_time,
       epoch_ms(ts) AS last_change_time
FROM r WHERE rn = 1 AND op <> 'd' AND after.id IS NOT NULL
