"""DuckDB SQL reference queries for the auditing jobs."""

_KEY_RELATIONSHIPS = [
    *(
        (kind, f"{kind}_id", source, target)
        for kind, parent in (("customer", "customers"), ("product", "products"))
        for source, target in (
            ("product_views", parent),
            (parent, "product_views"),
            ("labels_training", parent),
            ("labels_training", "product_views"),
            ("labels_training", "purchases"),
        )
    ),
    ("pair", "customer_id, product_id", "labels_training", "product_views"),
]
MISSING_KEY_COUNTS = " UNION ALL ".join(
    f"""SELECT '{kind}' AS key_kind, '{source}' AS source_table, '{target}' AS target_table,
               (SELECT count(DISTINCT ({key})) FROM {source}) AS source_keys,
               count(DISTINCT ({key})) AS missing_keys, count(*) AS missing_rows
        FROM {source} ANTI JOIN {target} USING ({key})"""
    for kind, key, source, target in _KEY_RELATIONSHIPS
)

SPLIT_LEAKAGE = """
WITH leaked AS (
    SELECT * FROM purchases SEMI JOIN labels_predict USING (customer_id, product_id)
    WHERE purchased_at >= TIMESTAMP '2017-01-01'),
counts AS (SELECT
    (SELECT count(DISTINCT customer_id) FROM labels_training) AS train_customers,
    (SELECT count(DISTINCT customer_id) FROM labels_predict) AS predict_customers,
    (SELECT count(DISTINCT customer_id) FROM labels_training SEMI JOIN labels_predict USING (customer_id))
        AS shared_customers,
    (SELECT count(DISTINCT product_id) FROM labels_training) AS train_products,
    (SELECT count(DISTINCT product_id) FROM labels_predict) AS predict_products,
    (SELECT count(DISTINCT product_id) FROM labels_training SEMI JOIN labels_predict USING (product_id))
        AS shared_products)
SELECT *, train_customers / nullif(train_customers + predict_customers, 0) AS train_customer_share,
       (SELECT count(DISTINCT (customer_id, product_id)) FROM leaked) AS leaked_pairs,
       (SELECT count(*) FROM leaked) AS leaked_purchases
FROM counts
"""

DENORMALISED_LABELS = """
SELECT customer_id, product_id, purchased, is_female, country, year_of_birth, is_premier, brand, product_type, price,
       on_sale, date_on_site, purchase_price, discount_type, purchased_at,
       count(*) OVER (PARTITION BY customer_id, product_id) AS pair_rows
FROM labels_training LEFT JOIN customers USING (customer_id) LEFT JOIN products USING (product_id)
LEFT JOIN purchases USING (customer_id, product_id)
"""

LABEL_VIEW_NULLS = """
WITH joined AS (SELECT * FROM labels_training LEFT JOIN product_views USING (customer_id, product_id))
SELECT column_name, (SELECT count(*) FROM joined) AS row_count, (SELECT count(*) FROM joined) - filled AS null_count
FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM joined) ON COLUMNS(*) INTO NAME column_name VALUE filled)
"""

UNDATED_PRODUCT_SALES = r"""
SELECT product_id, brand, product_type, customer_id, purchase_price, discount_type, purchased_at
FROM products JOIN purchases USING (product_id) WHERE contains(date_on_site, '\N')
"""

UNDATED_PRODUCT_FIRST_VIEWS = r"""
SELECT product_id, min(viewed_at) AS first_viewed_at
FROM products JOIN product_views USING (product_id) WHERE contains(date_on_site, '\N') GROUP BY ALL
"""

PAIR_TIMELINE = """
WITH steps AS (
    SELECT customer_id, product_id, 'view' AS event_kind, viewed_at AS event_at, view_only, NULL::BIGINT AS price_pence
    FROM product_views SEMI JOIN purchases USING (customer_id, product_id)
    UNION ALL
    SELECT customer_id, product_id, 'purchase', purchased_at, NULL, (purchase_price * 100)::BIGINT
    FROM purchases SEMI JOIN product_views USING (customer_id, product_id))
SELECT customer_id, product_id,
       (row_number() OVER (PARTITION BY customer_id, product_id
                           ORDER BY event_at, event_kind DESC, view_only, price_pence))::INT AS step_no,
       event_kind, event_at, view_only, price_pence
FROM steps
"""
