WITH w AS (SELECT * FROM waybill_log),
ids AS (SELECT before.id AS i FROM w WHERE before.id IS NOT NULL UNION SELECT after.id FROM w WHERE after.id IS NOT NULL),
day AS (SELECT DATE '1970-01-01' + CAST(floor((ts + 28800000) / 86400000) AS INTEGER) AS d FROM w)
SELECT 'waybill_op_allowed' AS rule, count(*) FILTER (WHERE op IS NULL OR op NOT IN ('r', 'c', 'u', 'd')) AS violations FROM w
UNION ALL SELECT 'waybill_image_present', count(*) FILTER (WHERE (op IN ('c', 'u') AND after IS NULL) OR (op = 'd' AND before IS NULL)) FROM w
UNION ALL SELECT 'waybill_amount_nonneg', count(*) FILTER (WHERE after IS NOT NULL AND (after.amount IS NULL OR after.amount < 0)) FROM w
UNION ALL SELECT 'waybill_ts_in_span', count(*) FILTER (WHERE d < DATE '2024-03-01' OR d > DATE '2024-04-14') FROM day
UNION ALL SELECT 'waybill_repeat', (SELECT count(*) FROM w) - (SELECT count(*) FROM (SELECT DISTINCT * FROM w))
UNION ALL SELECT 'cargo_key_unique', count(*) FROM (SELECT id FROM (SELECT DISTINCT * FROM cargo_lines) GROUP BY id HAVING count(*) > 1)
UNION ALL SELECT 'cargo_orphan', count(DISTINCT id) FROM cargo_lines c WHERE NOT EXISTS (SELECT 1 FROM ids WHERE ids.i = TRY_CAST(c.order_id AS BIGINT))
UNION ALL SELECT 'cargo_deleted_flag', count(*) FILTER (WHERE is_deleted IS NULL OR is_deleted NOT IN ('0', '1')) FROM cargo_lines
UNION ALL SELECT 'waybill_unknown_district', count(*) FROM w
    WHERE after IS NOT NULL AND NOT EXISTS (SELECT 1 FROM regions r WHERE r.id = TRY_CAST(w.after.sender_district_id AS BIGINT))
