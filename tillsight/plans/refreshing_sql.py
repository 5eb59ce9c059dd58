"""DuckDB reference queries for the refresh jobs, expressed as full rebuilds."""

from tillsight.plans.features_sql import explode_item_levels_sql, log_share_sql

CURRENT_CUSTOMER_FEATURES = f"""
WITH totals AS (
    SELECT customer_id, count(*) AS total_purchases, avg(on_sale::INT) AS on_sale_share
    FROM purchases LEFT JOIN products USING (product_id) GROUP BY ALL),
counts AS (
    SELECT customer_id, item_level, item_key, count(*) AS purchase_count FROM {explode_item_levels_sql("purchases")} GROUP BY ALL)
SELECT counts.*, total_purchases, purchase_count / total_purchases AS affinity, on_sale_share
FROM counts JOIN totals USING (customer_id)
"""

CURRENT_ITEM_POPULARITY = f"""
SELECT item_level, item_key, count(DISTINCT customer_id) AS buyers,
       buyers - count(DISTINCT customer_id) FILTER (purchased_at < TIMESTAMP '2017-01-01') AS new_buyers,
       {log_share_sql("count(DISTINCT customer_id)")} AS log_popularity
FROM {explode_item_levels_sql("purchases")} GROUP BY item_level, item_key
"""
