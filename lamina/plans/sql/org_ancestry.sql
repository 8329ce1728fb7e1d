WITH o AS (SELECT id, org_level, region_id FROM organs WHERE is_deleted = '0'),
p AS (
    SELECT o.id AS org_id, o.org_level, r0.id AS i0, r0.dict_code AS c0, r1.id AS i1, r1.dict_code AS c1,
           r2.id AS i2, r2.dict_code AS c2, r3.id AS i3, r3.dict_code AS c3
    FROM o LEFT JOIN regions r0 ON r0.id = o.region_id
    LEFT JOIN regions r1 ON r1.id = r0.parent_id
    LEFT JOIN regions r2 ON r2.id = r1.parent_id
    LEFT JOIN regions r3 ON r3.id = r2.parent_id)
SELECT org_id, org_level, CASE WHEN c0 = 'District' THEN i0 END AS district_id,
       CASE WHEN c0 = 'City' THEN i0 WHEN c1 = 'City' THEN i1 WHEN c2 = 'City' THEN i2 WHEN c3 = 'City' THEN i3 END AS city_id,
       CASE WHEN c0 = 'Province' THEN i0 WHEN c1 = 'Province' THEN i1 WHEN c2 = 'Province' THEN i2 WHEN c3 = 'Province' THEN i3 END AS province_id,
       CAST((i0 IS NOT NULL)::INT + (i1 IS NOT NULL)::INT + (i2 IS NOT NULL)::INT + (i3 IS NOT NULL)::INT AS INTEGER) AS depth
FROM p
