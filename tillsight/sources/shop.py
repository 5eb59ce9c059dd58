"""The shop's source tables and their schemas."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillsight.session import configure_shuffle_partitions, tune_session
from tillsight.sources import files

INTERACTIONS = ("view_only", "image_zoom", "photo_swipes", "video_plays", "size_checks")

_PAIR_KEY_TYPES = {"customer_id": "bigint", "product_id": "bigint"}

TABLE_SCHEMAS = {
    "customers": {
        "customer_id": "bigint",
        "is_female": "boolean",
        "country": "string",
        "year_of_birth": "int",
        "is_premier": "boolean",
    },
    "products": {
        "product_id": "bigint",
        "brand": "string",
        "product_type": "string",
        "price": "decimal(12,2)",
        "on_sale": "boolean",
        "date_on_site": "string",
    },
    "purchases": {
        **_PAIR_KEY_TYPES,
        "purchase_price": "decimal(12,2)",
        "discount_type": "string",
        "purchased_at": "timestamp_ntz",
    },
    "product_views": {
        **_PAIR_KEY_TYPES,
        "viewed_at": "timestamp_ntz",
        **dict.fromkeys(INTERACTIONS, "int"),
    },
    "labels_training": {**_PAIR_KEY_TYPES, "purchased": "boolean"},
    "labels_predict": {**_PAIR_KEY_TYPES, "purchase_probability": "double"},
    "logged_scores": {**_PAIR_KEY_TYPES, "model_name": "string", "score": "double"},
    "export_lines": {"file_name": "string", "line_no": "bigint", "line_text": "string"},
}


def get_schema_ddl(table_name: str) -> str:
    """Return a table's declared schema as a DDL string."""
    return ", ".join(
        f"{name} {data_type}" for name, data_type in TABLE_SCHEMAS[table_name].items()
    )


def tune_for_tables(spark: SparkSession, paths: Iterable[str]) -> None:
    """Tune the session and set the shuffle partition count from the total size of the tables that exist."""
    tune_session(spark)
    configure_shuffle_partitions(
        spark,
        sum(
            files.get_size_in_bytes(spark, path)
            for path in paths
            if files.exists(spark, path)
        ),
    )


@dataclass(frozen=True)
class Shop:
    """Lazy access to the shop's tables by name.

    ``edition`` returns a fingerprint of a table's current contents. ``cleaned`` is true for staged
    tables and false for raw ones.
    """

    table: Callable[[str], DataFrame]
    edition: Callable[[str], str]
    cleaned: bool = False

    @classmethod
    def open(cls, spark: SparkSession, data_dir: str) -> "Shop":
        """Open the tables stored in ``data_dir`` as ``<name>.parquet`` files or directories."""
        tune_for_tables(spark, (f"{data_dir}/{name}.parquet" for name in TABLE_SCHEMAS))
        return cls(
            lambda name: spark.read.schema(get_schema_ddl(name)).parquet(
                f"{data_dir}/{name}.parquet"
            ),
            lambda name: files.fingerprint(spark, f"{data_dir}/{name}.parquet"),
        )

    def origin(self, *table_names: str) -> dict[str, str]:
        """Return the input fingerprints to store with a result, so it is rebuilt when an input changes."""
        return {name: self.edition(name) for name in table_names}

    @property
    def customers(self) -> DataFrame:
        return self.table("customers")

    @property
    def products(self) -> DataFrame:
        return self.table("products")

    @property
    def purchases(self) -> DataFrame:
        return self.table("purchases")

    @property
    def views(self) -> DataFrame:
        return self.table("product_views")

    @property
    def labels_training(self) -> DataFrame:
        return self.table("labels_training")

    @property
    def labels_predict(self) -> DataFrame:
        return self.table("labels_predict")

    @property
    def logged_scores(self) -> DataFrame:
        return self.table("logged_scores")

    @property
    def export_lines(self) -> DataFrame:
        return self.table("export_lines")
