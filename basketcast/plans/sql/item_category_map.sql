SELECT DISTINCT item_id, category_id FROM item_catalog
