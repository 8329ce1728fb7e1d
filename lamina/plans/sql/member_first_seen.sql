WITH r AS (
    SELECT after.id AS member_id, op, after, ts,
           row_number() OVER (PARTITION BY after.id
                              ORDER BY ts, CASE op WHEN 'r' THEN 0 WHEN 'c' THEN 1 WHEN 'u' THEN 2 ELSE 3 END) AS rn
    FROM member_log WHERE after.id IS NOT NULL)
SELECT member_id, after.login_name, after.phone_num, after.email, epoch_ms(ts) AS first_time, op AS first_op
FROM r WHERE rn = 1
