WITH k AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY TRY_CAST(update_time AS TIMESTAMP) DESC NULLS LAST,
            TRY_CAST(status AS BIGINT) DESC NULLS LAST, TRY_CAST(create_time AS TIMESTAMP) DESC NULLS LAST, dt DESC,
            order_id DESC NULLS LAST, org_id DESC NULLS LAST, status DESC NULLS LAST, inbound_time DESC NULLS LAST,
            inbound_emp_id DESC NULLS LAST, sort_time DESC NULLS LAST, sorter_emp_id DESC NULLS LAST,
            outbound_time DESC NULLS LAST, outbound_emp_id DESC NULLS LAST) AS rn
        FROM (SELECT DISTINCT * FROM depot_scans WHERE is_deleted = '0')) WHERE rn = 1)
SELECT id AS scan_id, order_id AS waybill_id, org_id, epoch_ms(CAST(inbound_time AS BIGINT)) AS inbound_time,
       inbound_emp_id,
       DATE '1970-01-01' + CAST(floor((CAST(inbound_time AS BIGINT) + 28800000) / 86400000) AS INTEGER) AS inbound_day
FROM k WHERE inbound_time IS NOT NULL
