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
w AS (SELECT * FROM (VALUES (1), (7), (30)) x(n)),
hubs AS (SELECT id, region_id FROM organs WHERE is_deleted = '0' AND org_level = 1),
placed AS (
    SELECT after.id AS wid, arg_min_null(after.amount, ts) AS amount, TRY_CAST(arg_min_null(after.sender_city_id, ts) AS BIGINT) AS city,
           DATE '1970-01-01' + CAST(floor((min(ts) + 28800000) / 86400000) AS INTEGER) AS day
    FROM waybill_log WHERE op = 'c' AND after.id IS NOT NULL GROUP BY 1),
o AS (SELECT w.n, city AS city_id, count(*) AS order_count, sum(amount) AS order_amount
      FROM w JOIN placed p ON p.day BETWEEN DATE '2024-04-14' - (w.n - 1) AND DATE '2024-04-14' GROUP BY 1, 2),
tr AS (SELECT w.n, hubs.region_id AS city_id, count(*) AS trip_count, sum(actual_distance) AS total_distance,
              sum(secs) AS total_seconds
       FROM w JOIN m ON m.day BETWEEN DATE '2024-04-14' - (w.n - 1) AND DATE '2024-04-14'
       JOIN hubs ON hubs.id = m.start_org_id GROUP BY 1, 2)
SELECT coalesce(o.n, tr.n) AS window_days, coalesce(o.city_id, tr.city_id) AS city_id, o.order_count, o.order_amount,
       tr.trip_count, tr.total_distance, tr.total_seconds,
       round(CAST(tr.total_distance AS DECIMAL(30,6)) / nullif(tr.trip_count, 0), 2) AS avg_distance,
       round(CAST(tr.total_seconds AS DECIMAL(30,6)) / nullif(tr.trip_count, 0), 2) AS avg_seconds
FROM o FULL JOIN tr ON o.n = tr.n AND o.city_id IS NOT DISTINCT FROM tr.city_id
