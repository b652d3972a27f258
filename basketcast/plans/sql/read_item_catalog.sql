SELECT item_id, geohash, category_id FROM item_catalog
