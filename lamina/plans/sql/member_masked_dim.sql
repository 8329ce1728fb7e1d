WITH r AS (
    SELECT coalesce(after.id, before.id) AS mid, op, after, ts,
           row_number() OVER (PARTITION BY coalesce(after.id, before.id)
                              ORDER BY ts DESC, CASE op WHEN 'd' THEN 3 WHEN 'u' THEN 2 WHEN 'c' THEN 1 WHEN 'r' THEN 0 ELSE -1 END DESC) AS rn
    FROM member_log WHERE coalesce(after.id, before.id) IS NOT NULL)
SELECT mid AS member_id,
       CASE WHEN after.real_name IS NULL THEN NULL ELSE substring(after.real_name, 1, 1) || '*' END AS name_masked,
       CASE WHEN regexp_full_match(after.phone_num, '1[3-9][0-9]{9}') THEN substring(after.phone_num, 1, 3) || '*' END AS phone_masked,
       CASE WHEN regexp_full_match(after.email, '[a-zA-Z0-9_-]+@[a-zA-Z0-9_-]+(\.[a-zA-Z0-9_-]+)+')
            THEN '*@' || split_part(after.email, '@', -1) END AS email_masked,
       after.user_level, after.gender, DATE '1970-01-01' + TRY_CAST(after.birthday AS INTEGER) AS birthday,
       DATE '1970-01-01' + CAST(floor((ts + 28800000) / 86400000) AS INTEGER) AS start_date
FROM r WHERE rn = 1 AND op <> 'd'
