"""DuckDB reference queries for the feature jobs."""

from tillsight.plans.loading_sql import CLEAN_PRODUCTS

_PURCHASE_HISTORY = (
    "(SELECT * FROM purchases WHERE purchased_at < TIMESTAMP '2017-01-01')"
)


def explode_item_levels_sql(events: str) -> str:
    """Return a subquery that explodes each event into one row per item level."""
    return f"""(SELECT * FROM (
        SELECT *, unnest(['product', 'type', 'brand']) AS item_level,
               unnest([product_id::VARCHAR, product_type, brand]) AS item_key
        FROM {events} LEFT JOIN products USING (product_id)) WHERE item_key IS NOT NULL)"""


def log_share_sql(buyer_count_expr: str) -> str:
    return (
        f"log10(({buyer_count_expr} + 1) / (SELECT nullif(count(*), 0) FROM customers))"
    )


def snap_to_zero_sql(expr: str) -> str:
    return f"if(abs({expr}) <= 1e-9, 0.0, {expr})"


def zscore_sql(expr: str, window: str = "()", sample_expr: str | None = None) -> str:
    """Return SQL for the z-score of ``expr`` over a window, using the statistics of ``sample_expr`` if given."""
    sample_expr = sample_expr or expr
    zscore = f"(({expr}) - avg({sample_expr}) OVER {window}) / stddev_samp({sample_expr}) OVER {window}"
    return f"if(min({sample_expr}) OVER {window} < max({sample_expr}) OVER {window}, {snap_to_zero_sql(zscore)}, NULL)"


MEDIAN_BIRTH_YEAR = """
SELECT trunc(median(year_of_birth::DOUBLE))::INT FROM customers SEMI JOIN labels_training USING (customer_id)
"""

CUSTOMER_PROFILE = f"""
SELECT l.customer_id, c.customer_id IS NULL AS new_customer,
       CASE WHEN is_female THEN 1 WHEN NOT is_female THEN -1 ELSE 0 END AS is_female,
       coalesce(year_of_birth, ({MEDIAN_BIRTH_YEAR})) AS year_of_birth, coalesce(is_premier, false) AS is_premier,
       coalesce(nullif(country, ''), 'Unknown') AS country
FROM (SELECT customer_id FROM labels_training UNION SELECT customer_id FROM labels_predict) l
LEFT JOIN customers c ON c.customer_id = l.customer_id
"""

OUTCOME_LABELS = """
SELECT customer_id, product_id, EXISTS (
    SELECT 1 FROM purchases p WHERE p.customer_id = l.customer_id AND p.product_id = l.product_id
    AND purchased_at >= TIMESTAMP '2017-01-01') AS purchased
FROM labels_predict l
"""

ITEM_POPULARITY = f"""
SELECT item_level, item_key, count(DISTINCT customer_id) AS buyers,
       {log_share_sql("count(DISTINCT customer_id)")} AS log_popularity
FROM {explode_item_levels_sql(_PURCHASE_HISTORY)} SEMI JOIN labels_training USING (customer_id) GROUP BY item_level, item_key
"""

CUSTOMER_TOTALS = f"""
SELECT customer_id, count(*) AS total_purchases, avg(on_sale::INT) AS on_sale_share
FROM {_PURCHASE_HISTORY} LEFT JOIN products USING (product_id) GROUP BY ALL
"""

CUSTOMER_AFFINITY = f"""
SELECT customer_id, item_level, item_key, count(*) AS purchase_count, count(*) / max(total_purchases) AS affinity
FROM {explode_item_levels_sql(_PURCHASE_HISTORY)} JOIN ({CUSTOMER_TOTALS}) USING (customer_id) GROUP BY ALL
"""

VIEW_COUNTS = f"""
SELECT customer_id, item_level, item_key, count(*) AS view_count FROM {explode_item_levels_sql("product_views")} GROUP BY ALL
"""

PRICE_ZSCORES = f"""
SELECT product_id,
       if(product_type IS NULL, NULL, {zscore_sql("price::DOUBLE", "(PARTITION BY product_type)")}) AS price_to_type,
       if(brand IS NULL, NULL, {zscore_sql("price::DOUBLE", "(PARTITION BY brand)")}) AS price_to_brand
FROM products
"""

BRAND_TYPE_PROFILE = f"""
WITH cells AS (
    SELECT brand, product_type, count(*) / sum(count(*)) OVER (PARTITION BY brand) AS portion,
           median(price_to_type) AS z
    FROM products JOIN ({PRICE_ZSCORES}) USING (product_id) WHERE price_to_type IS NOT NULL
    GROUP BY brand, product_type),
grid AS (
    SELECT brand, unnest((SELECT list(DISTINCT product_type) FROM products WHERE product_type IS NOT NULL))
           AS product_type
    FROM (SELECT DISTINCT brand FROM products WHERE brand IS NOT NULL))
SELECT brand, product_type, coalesce(portion, 0) AS catalogue_share, coalesce({snap_to_zero_sql("z")}, 0) AS median_price_z
FROM grid LEFT JOIN cells USING (brand, product_type)
"""

_SALES_WITH_GENDER = f"products LEFT JOIN {_PURCHASE_HISTORY} USING (product_id) LEFT JOIN customers USING (customer_id)"

BRAND_FEMALE_SHARE = f"""
SELECT brand, count(is_female) AS known_purchases, coalesce(avg(is_female::INT), 0) AS brand_female_share
FROM {_SALES_WITH_GENDER} WHERE brand IS NOT NULL GROUP BY ALL
"""

TYPE_INDEXES = f"""
SELECT product_type, {zscore_sql("mean_price")} AS type_price_index, coalesce({zscore_sql("female")}, 0) AS type_female_index
FROM (SELECT product_type, avg((price * 100)::BIGINT) AS mean_price FROM products GROUP BY ALL)
JOIN (SELECT product_type, avg(is_female::INT) AS female FROM {_SALES_WITH_GENDER} GROUP BY ALL) USING (product_type)
"""

TYPE_SPEND = f"""
SELECT customer_id, product_type, coalesce(max(type_price_index), 0) AS type_spend,
       avg((purchase_price * 100)::BIGINT) AS mean_paid_pence
FROM {_PURCHASE_HISTORY} JOIN products USING (product_id) JOIN ({TYPE_INDEXES}) USING (product_type) GROUP BY ALL
"""

_ITEM_KEYS = {
    "product": "l.product_id::VARCHAR",
    "type": "p.product_type",
    "brand": "p.brand",
}
_ITEM_JOINS = " ".join(
    f"""LEFT JOIN seen {level}_v ON {level}_v.customer_id = l.customer_id
            AND {level}_v.item_level = '{level}' AND {level}_v.item_key = {key}
        LEFT JOIN liked {level}_a ON {level}_a.customer_id = l.customer_id
            AND {level}_a.item_level = '{level}' AND {level}_a.item_key = {key}
        LEFT JOIN popular {level}_p ON {level}_p.item_level = '{level}' AND {level}_p.item_key = {key}"""
    for level, key in _ITEM_KEYS.items()
)


def _expand_per_item_level(template: str) -> str:
    return ", ".join(template.replace("LEVEL", level) for level in _ITEM_KEYS)


def _build_feature_query(
    countries: list[str], extra_columns: str = "", extra_joins: str = ""
) -> str:
    country_flags = ", ".join(
        f"country = '{name}' AS country_{name.lower().replace(' ', '_')}"
        for name in countries
    )
    return f"""
    WITH seen AS ({VIEW_COUNTS}), liked AS ({CUSTOMER_AFFINITY}), popular AS ({ITEM_POPULARITY})
    SELECT data_split, l.customer_id, l.product_id, purchased, is_female, year_of_birth, is_premier, new_customer,
           price_pence, on_sale, days_on_site,
           {_expand_per_item_level("LEVEL_v.view_count AS LEVEL_view_count")},
           {_expand_per_item_level(f"coalesce(LEVEL_p.log_popularity, {log_share_sql('0')}) AS LEVEL_log_popularity")},
           {_expand_per_item_level("coalesce(LEVEL_a.affinity, 0) AS LEVEL_affinity")},
           coalesce(total_purchases, 0) AS total_purchases, coalesce(on_sale_share, 0) AS on_sale_share,
           {extra_columns} {country_flags}, country NOT IN {tuple(countries)} AS country_other
    FROM (SELECT 'train' AS data_split, customer_id, product_id, purchased FROM labels_training
          UNION ALL SELECT 'predict', customer_id, product_id, NULL FROM labels_predict) l
    JOIN ({CUSTOMER_PROFILE}) c ON c.customer_id = l.customer_id
    LEFT JOIN ({CLEAN_PRODUCTS}) p ON p.product_id = l.product_id
    LEFT JOIN ({CUSTOMER_TOTALS}) t ON t.customer_id = l.customer_id
    {_ITEM_JOINS} {extra_joins}
    """


INITIAL_FEATURES = _build_feature_query(
    [
        "UK",
        "France",
        "United States",
        "Germany",
        "Australia",
        "Russia",
        "Italy",
        "Spain",
        "Denmark",
        "Unknown",
    ]
)

_SIMILARITY_COLUMNS = "type_spend type_price_index type_female_index price_to_type price_to_brand brand_female_share"
_FEATURES_WITH_SIMILARITY = _build_feature_query(
    ["UK", "France", "United States", "Germany", "Unknown"],
    "".join(f"coalesce({name}, 0) AS {name}, " for name in _SIMILARITY_COLUMNS.split()),
    f"""LEFT JOIN ({TYPE_SPEND}) s ON s.customer_id = l.customer_id AND s.product_type = p.product_type
        LEFT JOIN ({TYPE_INDEXES}) i ON i.product_type = p.product_type
        LEFT JOIN ({PRICE_ZSCORES}) z ON z.product_id = l.product_id
        LEFT JOIN ({BRAND_FEMALE_SHARE}) b ON b.brand = p.brand""",
)
# The brand embedding cannot be expressed in SQL, so its five columns are omitted.
IMPROVED_FEATURES_WITHOUT_EMBEDDING = f"""
SELECT * EXCLUDE (new_customer, is_premier, product_affinity) FROM ({_FEATURES_WITH_SIMILARITY})
"""

_FEATURE_COLUMNS_EXPR = (
    "COLUMNS(* EXCLUDE (data_split, customer_id, product_id, purchased))::DOUBLE"
)
STANDARDISED_FEATURES = f"""
SELECT data_split, customer_id, product_id, purchased,
       {zscore_sql(_FEATURE_COLUMNS_EXPR, "()", f"if(data_split = 'train', {_FEATURE_COLUMNS_EXPR}, NULL)")}
FROM ({INITIAL_FEATURES})
"""


def _cumulative_units_sql(group_col: str) -> str:
    return f"""(SELECT customer_id, {group_col} AS code, purchased_at,
                       sum(count(*)) OVER (PARTITION BY customer_id, code ORDER BY purchased_at)::BIGINT AS units
                FROM purchases LEFT JOIN products USING (product_id) GROUP BY customer_id, code, purchased_at)"""


FEATURES_AT_VIEW_TIME = f"""
WITH seen AS (
    SELECT DISTINCT customer_id, product_id, viewed_at, product_type, brand,
           count(*) OVER (PARTITION BY customer_id, product_id ORDER BY viewed_at) AS product_views,
           count(product_type) OVER (PARTITION BY customer_id, product_type ORDER BY viewed_at) AS type_views,
           count(brand) OVER (PARTITION BY customer_id, brand ORDER BY viewed_at) AS brand_views
    FROM product_views LEFT JOIN products USING (product_id))
SELECT v.customer_id, product_id, viewed_at, product_views AS product_view_count,
       nullif(type_views, 0) AS type_view_count, nullif(brand_views, 0) AS brand_view_count,
       coalesce(a.units, 0) AS total_purchases, coalesce(t.units / a.units, 0) AS type_affinity,
       coalesce(b.units / a.units, 0) AS brand_affinity
FROM seen v
ASOF LEFT JOIN {_cumulative_units_sql("customer_id")} a ON a.customer_id = v.customer_id AND viewed_at > a.purchased_at
ASOF LEFT JOIN {_cumulative_units_sql("product_type")} t
    ON t.customer_id = v.customer_id AND t.code = product_type AND viewed_at > t.purchased_at
ASOF LEFT JOIN {_cumulative_units_sql("brand")} b
    ON b.customer_id = v.customer_id AND b.code = brand AND viewed_at > b.purchased_at
"""

_PRIOR_BUYER_COUNTS = {
    level: f"""(SELECT count(*) FROM firsts
                WHERE item_level = '{level}' AND item_key = {key} AND first_at < viewed_at::DATE)"""
    for level, key in _ITEM_KEYS.items()
}
VIEW_EXAMPLES = f"""
WITH firsts AS (
    SELECT item_level, item_key, min(purchased_at) AS first_at FROM {explode_item_levels_sql("purchases")}
    WHERE customer_id IN (SELECT customer_id FROM labels_training) GROUP BY item_level, item_key, customer_id)
SELECT l.customer_id, l.product_id, viewed_at,
       EXISTS (FROM purchases s WHERE s.customer_id = l.customer_id AND s.product_id = l.product_id
               AND purchased_at >= viewed_at) AS purchased,
       {_expand_per_item_level("LEVEL_view_count")}, total_purchases, type_affinity, brand_affinity,
       (SELECT coalesce(avg(q.on_sale::INT), 0) FROM purchases s JOIN products q ON q.product_id = s.product_id
        WHERE s.customer_id = l.customer_id AND purchased_at < viewed_at) AS on_sale_share,
       if(type_affinity > 0, coalesce(type_price_index, 0), 0) AS type_spend,
       {", ".join(f"{log_share_sql(buyer_count_expr)} AS {level}_log_popularity" for level, buyer_count_expr in _PRIOR_BUYER_COUNTS.items())},
       floor((epoch_us(date_on_site) - epoch_us(viewed_at)) / 86400e6)::INT AS days_on_site
FROM (FROM ({FEATURES_AT_VIEW_TIME}) SEMI JOIN labels_training USING (customer_id, product_id)) l
LEFT JOIN ({CLEAN_PRODUCTS}) p ON p.product_id = l.product_id
LEFT JOIN ({TYPE_INDEXES}) i ON i.product_type = p.product_type
"""

DAILY_BRAND_POPULARITY = f"""
WITH grid AS (
    SELECT brand, unnest(generate_series(DATE '2017-01-01', DATE '2017-01-31', INTERVAL 1 DAY))::DATE AS as_of_day
    FROM (SELECT DISTINCT brand FROM products WHERE brand IS NOT NULL))
SELECT g.brand, as_of_day, count(DISTINCT customer_id) AS buyers,
       {log_share_sql("count(DISTINCT customer_id)")} AS log_popularity
FROM grid g LEFT JOIN (SELECT * FROM purchases JOIN products USING (product_id)) s
    ON s.brand = g.brand AND purchased_at < as_of_day
GROUP BY g.brand, as_of_day
"""

# Exact distinct counts, which the sketches approximate.
EXACT_ITEM_AUDIENCE = f"""
SELECT item_level, item_key, coalesce(viewers, 0) AS viewers, coalesce(buyers, 0) AS buyers
FROM (SELECT item_level, item_key, count(DISTINCT customer_id) AS viewers FROM {explode_item_levels_sql("product_views")} GROUP BY ALL)
FULL JOIN (SELECT item_level, item_key, count(DISTINCT customer_id) AS buyers FROM {explode_item_levels_sql(_PURCHASE_HISTORY)} GROUP BY ALL)
USING (item_level, item_key)
"""
