WITH o AS (SELECT * FROM organs WHERE is_deleted = '0'),
     r AS (SELECT * FROM regions WHERE is_deleted = 0)
SELECT o.id AS org_id, o.org_name, o.org_level, o.region_id, r.name AS region_name, r.dict_code AS region_code,
       o.org_parent_id, p.org_name AS org_parent_name
FROM o LEFT JOIN r ON r.id = o.region_id LEFT JOIN o p ON p.id = o.org_parent_id
