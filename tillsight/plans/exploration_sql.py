"""DuckDB SQL reference queries for the exploration jobs."""

from tillsight.plans.features_sql import (
    explode_item_levels_sql,
    snap_to_zero_sql,
    zscore_sql,
)
from tillsight.plans.loading_sql import CLEAN_PRODUCTS

_DISCOUNT = "coalesce(nullif(discount_type, ''), 'No Discount')"
_INTERACTIONS = (
    "view_only",
    "image_zoom",
    "photo_swipes",
    "video_plays",
    "size_checks",
)


def _share_sql(condition: str) -> str:
    return f"avg(coalesce({condition}, false)::INT)"


_HEADLINE_METRIC_SPECS = [
    ("customers", "count(*)", "customers"),
    ("female_share", _share_sql("is_female"), "customers"),
    ("premier_share", _share_sql("is_premier"), "customers"),
    (
        "millennial_share",
        _share_sql("year_of_birth BETWEEN 1980 AND 1999"),
        "customers",
    ),
    ("no_country_share", _share_sql("country IS NULL OR country = ''"), "customers"),
    ("products", "count(*)", "products"),
    ("on_sale_share", _share_sql("on_sale"), "products"),
    ("free_products", "count(*) FILTER (price = 0)", "products"),
    ("purchases", "count(*)", "purchases"),
    ("no_discount_share", _share_sql(f"{_DISCOUNT} = 'No Discount'"), "purchases"),
    ("views", "count(*)", "product_views"),
    ("viewers", "count(DISTINCT customer_id)", "product_views"),
    ("viewed_products", "count(DISTINCT product_id)", "product_views"),
    ("training_pairs", "count(*)", "labels_training"),
    ("training_customers", "count(DISTINCT customer_id)", "labels_training"),
    ("training_products", "count(DISTINCT product_id)", "labels_training"),
    ("purchased_share", _share_sql("purchased"), "labels_training"),
]
HEADLINE_FIGURES = " UNION ALL ".join(
    f"SELECT '{name}' AS figure, ({expr})::DOUBLE AS figure_value FROM {table}"
    for name, expr, table in _HEADLINE_METRIC_SPECS
)

CLASS_BALANCE = """
SELECT purchased, count(*) AS pair_count, round(100 * (count(*) / sum(count(*)) OVER ()), 2) AS pair_percent
FROM labels_training GROUP BY purchased
"""

_BIRTH_BAND = """CASE WHEN year_of_birth < 1910 THEN 'before_1910' WHEN year_of_birth < 2010 THEN '1910_to_2009'
                      WHEN year_of_birth >= 2010 THEN 'from_2010' END"""
ATTRIBUTE_COUNTS = " UNION ALL ".join(
    f"""SELECT '{name}' AS attribute, coalesce(({expr})::VARCHAR, 'Unknown') AS attribute_value,
               count(*) AS row_count, count(*) / (SELECT count(*) FROM {table}) AS row_share
        FROM {table} GROUP BY attribute_value"""
    for name, expr, table in (
        ("is_female", "is_female", "customers"),
        ("is_premier", "is_premier", "customers"),
        ("year_of_birth", "year_of_birth", "customers"),
        ("birth_band", _BIRTH_BAND, "customers"),
        ("on_sale", "on_sale", "products"),
    )
)

TOP_CATEGORIES = f"""
WITH named AS (
    SELECT 'country' AS dimension, coalesce(nullif(country, ''), 'Unknown') AS label FROM customers
    UNION ALL SELECT 'discount_type', {_DISCOUNT} FROM purchases
    UNION ALL SELECT 'brand', brand FROM products
    UNION ALL SELECT 'product_type', product_type FROM products),
counted AS (
    SELECT dimension, label, count(*) AS n, sum(count(*)) OVER (PARTITION BY dimension) AS total,
           row_number() OVER (PARTITION BY dimension ORDER BY count(*) DESC, label) AS nth
    FROM named WHERE label IS NOT NULL GROUP BY dimension, label)
SELECT dimension, least(nth, 11)::INT AS place, if(nth > 10, 'Other', label) AS category,
       sum(n)::BIGINT AS row_count, sum(n) / max(total) AS row_share
FROM counted GROUP BY ALL
"""

_SALE_DAYS = """SELECT unnest(generate_series(min(purchased_at)::DATE, max(purchased_at)::DATE, INTERVAL 1 DAY))::DATE
                AS sale_day FROM purchases"""

DAILY_SALES = f"""
SELECT sale_day, count(purchased_at) AS purchase_count, if(isodow(sale_day) < 6, purchase_count, NULL) AS workday_count,
       if(isodow(sale_day) < 6, NULL, purchase_count) AS weekend_count
FROM ({_SALE_DAYS}) LEFT JOIN purchases ON purchased_at::DATE = sale_day GROUP BY sale_day
"""

WEEKDAY_SEASONALITY = f"""
SELECT (isodow(sale_day) - 1)::INT AS weekday_no, dayname(sale_day) AS day_name,
       sum(purchase_count)::BIGINT AS purchase_count, {snap_to_zero_sql("avg(z)")} AS mean_z
FROM (SELECT *, {zscore_sql("purchase_count", "(PARTITION BY date_trunc('week', sale_day))")} AS z FROM ({DAILY_SALES}))
GROUP BY weekday_no, day_name
"""

DAILY_TOP_DISCOUNTS = f"""
WITH sales AS (SELECT purchased_at::DATE AS sale_day, {_DISCOUNT} AS label, 1 AS unit FROM purchases),
leaders AS (
    SELECT label, (row_number() OVER (ORDER BY count(*) DESC, label))::INT AS place FROM sales
    GROUP BY label QUALIFY place <= 10),
grid AS (SELECT *, unnest((SELECT list(sale_day) FROM ({_SALE_DAYS}))) AS sale_day FROM leaders)
SELECT sale_day, label AS discount_type, place, count(unit) AS purchase_count
FROM grid LEFT JOIN sales USING (sale_day, label) GROUP BY ALL
"""

DISCOUNT_LIFETIMES = """
WITH uses AS (
    SELECT discount_type, count(*) AS purchase_count, list(purchased_at::DATE ORDER BY purchased_at) AS days
    FROM purchases WHERE discount_type NOT IN ('', 'No Discount') GROUP BY ALL)
SELECT discount_type, purchase_count, days[1] AS first_day, days[(90 * purchase_count + 99) // 100] AS bulk_day,
       days[-1] AS last_day, (last_day - bulk_day)::INT AS tail_days
FROM uses
"""

REPEAT_PURCHASE_SHARES = f"""
WITH numbered AS (
    SELECT item_level, row_number() OVER (PARTITION BY customer_id, item_level, item_key) > 1 AS repeats
    FROM {explode_item_levels_sql("purchases")})
SELECT item_level, count(*) AS purchase_count, count(*) FILTER (repeats) AS repeat_count,
       avg(repeats::INT) AS repeat_share
FROM numbered GROUP BY ALL
"""

BASKET_SIZES = """
SELECT least(n, 11)::INT AS basket_size, count(*) AS basket_count, count(*) / sum(count(*)) OVER () AS basket_share
FROM (SELECT count(*) AS n FROM purchases GROUP BY customer_id, purchased_at) GROUP BY basket_size
"""

BRAND_SIZE_THRESHOLDS = " UNION ALL ".join(
    f"""SELECT {size} AS min_products, count(*) FILTER (n >= {size}) AS brand_count,
               avg((n >= {size})::INT) AS brand_share
        FROM (SELECT count(*) AS n FROM products WHERE brand IS NOT NULL GROUP BY brand)"""
    for size in (10, 100, 250)
)

ROLLING_PRODUCT_ADDITIONS = f"""
WITH dated AS (SELECT brand, date_on_site::DATE AS listing_day FROM ({CLEAN_PRODUCTS})),
listed AS (
    SELECT 'all' AS series, listing_day, 1 AS unit FROM dated
    UNION ALL SELECT 'largest_brand', listing_day, 1 FROM dated WHERE brand = (
        SELECT brand FROM products WHERE brand IS NOT NULL GROUP BY brand ORDER BY count(*) DESC, brand LIMIT 1)),
grid AS (
    SELECT series, unnest(generate_series(min(listing_day), max(listing_day), INTERVAL 1 DAY))::DATE AS listing_day
    FROM listed GROUP BY series)
SELECT *, if(count(*) OVER recent = 30, sum(added) OVER recent, NULL)::BIGINT AS added_30_days
FROM (SELECT series, listing_day, count(unit) AS added FROM grid LEFT JOIN listed USING (series, listing_day)
      GROUP BY ALL)
WINDOW recent AS (PARTITION BY series ORDER BY listing_day ROWS 29 PRECEDING)
"""

NUMERIC_SUMMARY = " UNION ALL ".join(
    f"""SELECT '{column}' AS column_name, count(v) AS value_count, avg(v) AS mean_value, stddev_samp(v) AS sd_value,
               min(v) AS min_value, quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50,
               quantile_cont(v, 0.75) AS p75, max(v) AS max_value
        FROM (SELECT {column}::DOUBLE AS v FROM {"products" if column == "price" else "product_views"})"""
    for column in ("price", *_INTERACTIONS)
)

PRICE_DENSITY = """
WITH prices AS (
    SELECT price::DOUBLE AS price, unnest(range(100) || range(100, 600, 10)) AS x,
           (SELECT if(min(price) < max(price), stddev_samp(price::DOUBLE) * pow(count(*), -0.2), NULL)
            FROM products) AS h
    FROM products),
estimates AS (SELECT x, avg(exp(-pow((x - price) / h, 2) / 2) / (h * sqrt(2 * pi()))) AS d FROM prices GROUP BY x)
SELECT x::INT AS price_point, if(d < 1e-100, 0, d) AS density
FROM (SELECT unnest(range(100) || range(100, 600, 10)) AS x) LEFT JOIN estimates USING (x)
"""

_ENTITY_VIEWS = """(
    SELECT 'product' AS entity_kind, product_id AS entity_id, count(*) AS view_count FROM product_views GROUP BY ALL
    UNION ALL SELECT 'customer', customer_id, count(*) FROM product_views GROUP BY ALL)"""

MOST_ACTIVE = f"""
SELECT entity_kind, (row_number() OVER (PARTITION BY entity_kind ORDER BY view_count DESC, entity_id))::INT AS place,
       entity_id, view_count
FROM {_ENTITY_VIEWS} QUALIFY place <= 1000
"""

ACTIVITY_CURVE = f"""
SELECT entity_kind, row_number() OVER (PARTITION BY entity_kind ORDER BY view_count, entity_id) AS place,
       entity_id, view_count
FROM {_ENTITY_VIEWS} QUALIFY place % 1000 = 1
"""

INTERACTION_DISTRIBUTION = " UNION ALL ".join(
    f"""SELECT '{column}' AS interaction, least({column}, 5) AS capped_value, count(*) AS view_count,
               count(*) / sum(count(*)) OVER () AS view_share
        FROM product_views WHERE {column} IS NOT NULL GROUP BY capped_value"""
    for column in _INTERACTIONS
)

_PAIR_VIEWS = "(SELECT customer_id, product_id, count(*) AS view_count FROM product_views GROUP BY ALL)"
_VIEWED_LABELS = f"labels_training JOIN {_PAIR_VIEWS} USING (customer_id, product_id)"

REPEAT_VIEW_DISTRIBUTION = f"""
SELECT view_count, count(*) AS pair_count, count(*) / sum(count(*)) OVER () AS pair_share
FROM {_PAIR_VIEWS} GROUP BY view_count
"""

VIEW_DISTRIBUTION_BY_LABEL = f"""
SELECT view_count, coalesce(bought / nullif(sum(bought) OVER (), 0), 0) AS bought_share,
       coalesce(unbought / nullif(sum(unbought) OVER (), 0), 0) AS unbought_share
FROM (SELECT view_count, count(*) FILTER (purchased) AS bought, count(*) FILTER (NOT purchased) AS unbought
      FROM {_VIEWED_LABELS} GROUP BY ALL)
"""

CONVERSION_BY_VIEW_COUNT = f"""
SELECT least(view_count, 10)::INT AS capped_views, count(*) AS pair_count,
       count(*) FILTER (purchased) AS positive_count, avg(purchased::INT) AS purchase_rate
FROM {_VIEWED_LABELS} GROUP BY ALL
"""

VIEWS_BY_GENDER = """
SELECT is_female, count(DISTINCT customer_id) AS viewers, count(*) AS view_count, view_count / viewers AS mean_views
FROM product_views JOIN customers USING (customer_id) WHERE is_female IS NOT NULL GROUP BY is_female
"""

PURCHASE_VARIETY = """
WITH buyer AS (
    SELECT customer_id, is_female, year_of_birth, count(DISTINCT product_type) AS kinds, count(DISTINCT brand) AS brands
    FROM purchases JOIN products USING (product_id) JOIN customers USING (customer_id) GROUP BY ALL)
SELECT segment, segment_value, count(*) AS buyers, avg(kinds) AS mean_types, stddev_samp(kinds) AS sd_types,
       avg(brands) AS mean_brands, stddev_samp(brands) AS sd_brands
FROM (SELECT *, 'gender' AS segment, if(is_female, 'female', 'male') AS segment_value
      FROM buyer WHERE is_female IS NOT NULL
      UNION ALL SELECT *, 'birth_year', year_of_birth::VARCHAR FROM buyer WHERE year_of_birth BETWEEN 1960 AND 2000)
GROUP BY ALL
"""
