WITH t AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY TRY_CAST(update_time AS TIMESTAMP) DESC NULLS LAST,
                                     TRY_CAST(create_time AS TIMESTAMP) DESC NULLS LAST, dt DESC) AS rn
        FROM (SELECT DISTINCT * FROM trips WHERE is_deleted = '0' AND status = '64003' AND actual_end_time IS NOT NULL))
    WHERE rn = 1),
m AS (SELECT driver1_emp_id AS d1, driver2_emp_id AS d2, actual_distance AS dist,
             CAST(actual_end_time AS BIGINT) > CAST(actual_start_time AS BIGINT) + estimated_time * 60000 AS late,
             CAST(trunc((CAST(actual_end_time AS BIGINT) - CAST(actual_start_time AS BIGINT)) / 1000) AS BIGINT) AS secs,
             CASE WHEN driver2_emp_id IS NULL THEN 1 ELSE 2 END AS k,
             DATE '1970-01-01' + CAST(floor((CAST(actual_end_time AS BIGINT) + 28800000) / 86400000) AS INTEGER) AS day
      FROM t),
credit AS (
    SELECT d1 AS driver, * FROM m UNION ALL SELECT d2 AS driver, * FROM m WHERE d2 IS NOT NULL),
w AS (SELECT * FROM (VALUES (7), (30)) x(n)),
agg AS (
    SELECT w.n, driver, count(*) AS trips, sum(CAST(dist AS DECIMAL(20,3)) / k) AS dist,
           sum(CAST(secs AS DOUBLE) / k) AS secs, count(*) FILTER (WHERE late) AS late
    FROM w JOIN credit c ON c.day BETWEEN DATE '2024-04-14' - (w.n - 1) AND DATE '2024-04-14'
    GROUP BY 1, 2)
SELECT n AS window_days, driver AS driver_emp_id, trips AS trip_count, CAST(dist AS DECIMAL(20,3)) AS total_distance,
       secs AS total_seconds, late AS late_count,
       ((200 * CAST(round(dist * 1000) AS HUGEINT) + 1000 * trips) // (2000 * trips)) / 100.0 AS avg_distance,
       ((200 * CAST(round(secs * 10) AS HUGEINT) + 10 * trips) // (20 * trips)) / 100.0 AS avg_seconds
FROM agg
