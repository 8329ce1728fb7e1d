SELECT 'waybill' AS source, coalesce(after.id, before.id) AS record_key, op, epoch_ms(ts) AS change_time, after.status AS status
FROM (SELECT DISTINCT * FROM waybill_log) WHERE coalesce(after.id, before.id) IS NOT NULL
UNION ALL
SELECT 'member', coalesce(after.id, before.id), op, epoch_ms(ts), CAST(NULL AS VARCHAR)
FROM (SELECT DISTINCT * FROM member_log) WHERE coalesce(after.id, before.id) IS NOT NULL
