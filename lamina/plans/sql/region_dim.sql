SELECT id AS region_id, parent_id, name, dict_code, short_name FROM regions WHERE is_deleted = 0
