WITH r AS (
    SELECT after.id AS member_id,
           CASE WHEN op = 'r' THEN DATE '2024-03-01' ELSE DATE '1970-01-01' + CAST(floor((ts + 28800000) / 86400000) AS INTEGER) END AS start_date,
           after, ts, CASE op WHEN 'r' THEN 0 WHEN 'c' THEN 1 WHEN 'u' THEN 2 ELSE -1 END AS o
    FROM member_log WHERE after.id IS NOT NULL AND op <> 'd'),
d AS (SELECT member_id, start_date, arg_max_null(after, (ts, o)) AS img FROM r GROUP BY 1, 2),
v AS (SELECT *, coalesce(lead(start_date) OVER (PARTITION BY member_id ORDER BY start_date) - 1, DATE '9999-12-31') AS end_date FROM d)
SELECT member_id, start_date, end_date, img.login_name, img.user_level, md5(img.passwd) AS passwd_md5,
       md5(img.real_name) AS real_name_md5,
       CASE WHEN regexp_full_match(img.phone_num, '1[3-9][0-9]{9}') THEN md5(img.phone_num) END AS phone_md5,
       CASE WHEN regexp_full_match(img.email, '[a-zA-Z0-9_-]+@[a-zA-Z0-9_-]+(\.[a-zA-Z0-9_-]+)+') THEN md5(img.email) END AS email_md5,
       DATE '1970-01-01' + TRY_CAST(img.birthday AS INTEGER) AS birthday
FROM v
