SELECT category_id, count(DISTINCT item_id) AS n_items FROM item_catalog GROUP BY category_id
