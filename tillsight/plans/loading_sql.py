"""DuckDB reference queries for the loading jobs."""


def _parse_timestamp_sql(expr: str) -> str:
    pattern = r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?"
    return f"if(regexp_full_match({expr}, '{pattern}') AND {expr} >= '0001', try_cast({expr} AS TIMESTAMP), NULL)"


def _parse_digits_sql(expr: str, integer_type: str) -> str:
    return rf"if(regexp_full_match({expr}, '\d+'), try_cast({expr} AS {integer_type}), NULL)"


# Represent timestamps as integer picoseconds so that means and half-to-even rounding are exact.
CLEAN_PRODUCTS = f"""
WITH parsed AS (SELECT *, epoch_us({_parse_timestamp_sql("date_on_site")})::HUGEINT * 1000000 AS own FROM products),
by_brand AS (
    SELECT *, coalesce(own, if(brand IS NULL, NULL, sum(own) OVER same // count(own) OVER same)) AS filled
    FROM parsed WINDOW same AS (PARTITION BY brand)),
overall AS (SELECT *, coalesce(filled, sum(filled) OVER () // count(filled) OVER ()) AS exact FROM by_brand),
parts AS (
    SELECT *, (exact % 1000000000000 + 1000000000000) % 1000000000000 AS fraction,
           (exact - fraction) // 1000000000000 AS whole
    FROM overall),
rounded AS (
    SELECT *, (whole + (fraction > 500000000000 OR (fraction = 500000000000 AND whole % 2 <> 0))::INT)::BIGINT AS listed
    FROM parts)
SELECT product_id, brand, product_type, (price * 100)::BIGINT AS price_pence, on_sale,
       make_timestamp(listed * 1000000) AS date_on_site,
       CASE WHEN own IS NOT NULL THEN 'own' WHEN filled IS NOT NULL THEN 'brand' ELSE 'overall' END AS date_source,
       floor((listed - epoch(TIMESTAMP '2017-02-01')) / 86400)::INT AS days_on_site
FROM rounded
"""

PURCHASES_BY_PERIOD = """
SELECT customer_id, product_id, (purchase_price * 100)::BIGINT AS price_pence,
       coalesce(nullif(discount_type, ''), 'No Discount') AS discount_type, purchased_at,
       if(purchased_at < TIMESTAMP '2017-01-01', 'history', 'outcome') AS purchase_period
FROM purchases
"""

_NUMERIC_COLUMNS = {
    "customers": "customer_id year_of_birth",
    "products": "product_id price",
    "purchases": "customer_id product_id purchase_price",
    "product_views": "customer_id product_id view_only image_zoom photo_swipes video_plays size_checks",
}
_COLUMN_RANGES = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, min(v)::BIGINT AS min_value,
               max(v)::BIGINT AS max_value, count(*) - count(v) AS null_count
        FROM (SELECT {column} * {100 if "price" in column else 1} AS v FROM {table})"""
    for table, columns in _NUMERIC_COLUMNS.items()
    for column in columns.split()
)
NARROW_TYPES = f"""
SELECT *, CASE WHEN min_value IS NULL OR (min_value >= 0 AND max_value <= 1) THEN 'boolean'
               WHEN min_value >= -128 AND max_value <= 127 THEN 'tinyint'
               WHEN min_value >= -32768 AND max_value <= 32767 THEN 'smallint'
               WHEN min_value >= -2147483648 AND max_value <= 2147483647 THEN 'int'
               ELSE 'bigint' END AS narrow_type
FROM ({_COLUMN_RANGES})
"""

_CSV_FIELD_PATTERN = """("([^"]|"")*"|[^,"]*),"""
_EXPORT_LINES = f"""
split AS (
    SELECT file_name, line_no,
           list_transform(regexp_extract_all(line_text || ',', '{_CSV_FIELD_PATTERN}', 1),
                          lambda f: if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f)) AS cells
    FROM export_lines WHERE regexp_full_match(line_text || ',', '({_CSV_FIELD_PATTERN})+')),
lines AS (
    SELECT l.file_name, h.cells AS titles, l.cells
    FROM split l JOIN split h ON h.file_name = l.file_name AND h.line_no = 1
    WHERE l.line_no <> 1 AND len(l.cells) = len(h.cells) AND list_unique(h.cells) = len(h.cells)
      AND NOT list_contains(h.cells, ''))
"""


def _field_by_header_sql(header: str) -> str:
    return f"cells[list_position(titles, '{header}')]"


PURCHASE_EXPORT_ROWS = rf"""
WITH {_EXPORT_LINES}
SELECT * FROM (
    SELECT file_name, {_parse_digits_sql(_field_by_header_sql("customerId"), "BIGINT")} AS customer_id,
           {_parse_digits_sql(_field_by_header_sql("productId"), "BIGINT")} AS product_id,
           if(regexp_full_match({_field_by_header_sql("purchasePrice")}, '\d{{1,10}}(\.\d\d?)?'),
              (try_cast({_field_by_header_sql("purchasePrice")} AS DECIMAL(12, 2)) * 100)::BIGINT, NULL) AS price_pence,
           if({_field_by_header_sql("discountType")} = '', 'No Discount', {_field_by_header_sql("discountType")}) AS discount_type,
           {_parse_timestamp_sql(_field_by_header_sql("date"))} AS purchased_at
    FROM lines WHERE starts_with(file_name, 'purchases_') AND len(titles) = 5)
WHERE COLUMNS(*) IS NOT NULL
"""

VIEW_EXPORT_ROWS = f"""
WITH {_EXPORT_LINES},
counted AS (
    SELECT *, list_sort(list_filter(
        list_transform(range(1, len(titles) + 1), lambda i: {{'title': titles[i], 'cell': cells[i]}}),
        lambda e: e.cell <> '' AND e.title NOT IN ('customerId', 'productId', 'date', 'viewOnly', 'imageZoom')
    )) AS extras
    FROM lines WHERE starts_with(file_name, 'views_'))
SELECT * FROM (
    SELECT file_name, {_parse_digits_sql(_field_by_header_sql("customerId"), "BIGINT")} AS customer_id,
           {_parse_digits_sql(_field_by_header_sql("productId"), "BIGINT")} AS product_id, {_parse_timestamp_sql(_field_by_header_sql("date"))} AS viewed_at,
           {_parse_digits_sql(_field_by_header_sql("viewOnly"), "INT")} AS view_only, {_parse_digits_sql(_field_by_header_sql("imageZoom"), "INT")} AS image_zoom,
           coalesce(array_to_string(
               list_transform(extras, lambda e: e.title || '=' || {_parse_digits_sql("e.cell", "INT")}), ';'), ''
           ) AS extra_counters
    FROM counted WHERE len(list_filter(extras, lambda e: {_parse_digits_sql("e.cell", "INT")} IS NULL)) = 0)
WHERE COLUMNS(*) IS NOT NULL
"""
