WITH r AS (
    SELECT coalesce(after.id, before.id) AS mid, op, after, ts,
           row_number() OVER (PARTITION BY coalesce(after.id, before.id)
                              ORDER BY ts DESC, CASE op WHEN 'd' THEN 3 WHEN 'u' THEN 2 WHEN 'c' THEN 1 WHEN 'r' THEN 0 ELSE -1 END DESC) AS rn
    FROM member_log WHERE coalesce(after.id, before.id) IS NOT NULL)
SELECT mid AS member_id, after.login_name, after.nick_name, after.real_name, after.phone_num, after.email,
       after.user_level, after.gender, epoch_ms(ts) AS last_change_time
FROM r WHERE rn = 1 AND op <> 'd'
