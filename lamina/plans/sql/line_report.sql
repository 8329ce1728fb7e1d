WITH t AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY TRY_CAST(update_time AS TIMESTAMP) DESC NULLS LAST,
                                     TRY_CAST(create_time AS TIMESTAMP) DESC NULLS LAST, dt DESC) AS rn
        FROM (SELECT DISTINCT * FROM trips WHERE is_deleted = '0' AND status = '64003' AND actual_end_time IS NOT NULL))
    WHERE rn = 1),
m AS (SELECT *, CAST(actual_start_time AS BIGINT) AS s, CAST(actual_end_time AS BIGINT) AS e,
             CAST(trunc((CAST(actual_end_time AS BIGINT) - CAST(actual_start_time AS BIGINT)) / 1000) AS BIGINT) AS secs,
             CAST(actual_end_time AS BIGINT) > CAST(actual_start_time AS BIGINT) + estimated_time * 60000 AS late,
             DATE '1970-01-01' + CAST(floor((CAST(actual_end_time AS BIGINT) + 28800000) / 86400000) AS INTEGER) AS day
      FROM t),
w AS (SELECT * FROM (VALUES (7), (30)) x(n))
SELECT w.n AS window_days, line_id, count(*) AS trip_count, sum(actual_distance) AS total_distance,
       sum(secs) AS total_seconds, sum(order_num) AS order_count
FROM w JOIN m ON m.day BETWEEN DATE '2024-04-14' - (w.n - 1) AND DATE '2024-04-14'
GROUP BY w.n, line_id
