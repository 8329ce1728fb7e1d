SELECT id AS sku_id, spu_id, price, sku_name, tm_id, tm_name, category1_id, category1_name, category2_id, category2_name,
       category3_id, category3_name, is_sale, create_time
FROM skus
