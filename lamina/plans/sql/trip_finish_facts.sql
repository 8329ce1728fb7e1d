WITH t AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY TRY_CAST(update_time AS TIMESTAMP) DESC NULLS LAST, TRY_CAST(create_time AS TIMESTAMP) DESC NULLS LAST, dt DESC) AS rn
        FROM (SELECT DISTINCT * FROM trips
              WHERE is_deleted = '0' AND status = '64003' AND actual_end_time IS NOT NULL)) WHERE rn = 1),
m AS (SELECT *, CAST(actual_start_time AS BIGINT) AS s, CAST(actual_end_time AS BIGINT) AS e FROM t)
SELECT id AS trip_id, shift_id, line_id, start_org_id, end_org_id, truck_id, driver1_emp_id, driver2_emp_id,
       CASE WHEN driver1_name IS NULL THEN NULL ELSE substring(driver1_name, 1, 1) || '*' END AS driver1_name_masked,
       CASE WHEN driver2_name IS NULL THEN NULL ELSE substring(driver2_name, 1, 1) || '*' END AS driver2_name_masked,
       md5(truck_no) AS truck_no_md5, epoch_ms(s) AS start_time, epoch_ms(e) AS end_time,
       CAST(trunc((e - s) / 1000) AS BIGINT) AS duration_sec,
       epoch_ms(s + estimated_time * 60000) AS planned_end_time, actual_distance AS distance,
       e > s + estimated_time * 60000 AS is_late,
       DATE '1970-01-01' + CAST(floor((e + 28800000) / 86400000) AS INTEGER) AS finish_day
FROM m
