"""Jobs that audit cross-table consistency and trace individual customer-product pairs."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.defaults import PAIR_KEY
from tillsight.operators import audits
from tillsight.operators.cleaning import clean_purchases
from tillsight.operators.frames import merge_summaries, union_with_tag
from tillsight.operators.timelines import pair_steps
from tillsight.session import checkpoint_dataframe, run_concurrently
from tillsight.sources.shop import Shop
from tillsight.sources.store import Workspace


def _get_table_relationships(parent_table: str) -> list[tuple[str, str]]:
    label_relationships = [
        ("labels_training", target)
        for target in (parent_table, "product_views", "purchases")
    ]
    return [
        ("product_views", parent_table),
        (parent_table, "product_views"),
        *label_relationships,
    ]


# Maps each key kind to its key columns and the (source, target) table relationships to check.
AUDITED_RELATIONSHIPS = {
    "customer": (["customer_id"], _get_table_relationships("customers")),
    "product": (["product_id"], _get_table_relationships("products")),
    "pair": (PAIR_KEY, [("labels_training", "product_views")]),
}


def integrity_audit(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Count orphan ids, inactive customers and products, and labels without a view, and write the missing keys."""
    shop = Shop.open(spark, data_dir)
    workspace = Workspace(spark, work_dir)

    def audit_key(key_kind: str) -> DataFrame:
        key_cols, relationships = AUDITED_RELATIONSHIPS[key_kind]
        key_counts = checkpoint_dataframe(
            audits.count_rows_by_key(
                {name: shop.table(name) for tables in relationships for name in tables},
                key_cols,
            )
        )
        workspace.table(f"missing_{key_kind}_keys").write(
            audits.missing_keys(key_counts, key_cols, relationships)
        )
        return audits.summarise_referential_integrity(key_counts, relationships)

    summaries = run_concurrently(
        spark, [partial(audit_key, key_kind) for key_kind in AUDITED_RELATIONSHIPS]
    )
    return union_with_tag(dict(zip(AUDITED_RELATIONSHIPS, summaries)), "key_kind")


def split_leakage_audit(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return a one-row summary of training/prediction set overlap and target leakage from purchases.

    Writes the leaked purchases and the ids of customers present in both sets.
    """
    shop = Shop.open(spark, data_dir)
    workspace = Workspace(spark, work_dir)
    splits = {"train": shop.labels_training, "predict": shop.labels_predict}
    customer_counts, product_counts = (
        audits.count_rows_by_key(splits, [key]) for key in PAIR_KEY
    )
    leaked_df, _ = run_concurrently(
        spark,
        [
            lambda: workspace.table("leaked_purchases").write(
                audits.leaked_purchases(shop.purchases, splits["predict"])
            ),
            lambda: workspace.table("shared_customers").write(
                audits.get_shared_keys(customer_counts, *splits)
            ),
        ],
    )
    train_share = F.try_divide(
        "train_customers", F.col("train_customers") + F.col("predict_customers")
    )
    summaries = [
        audits.count_key_overlap(customer_counts, *splits, "customers"),
        audits.count_key_overlap(product_counts, *splits, "products"),
        leaked_df.agg(
            F.count_distinct(*PAIR_KEY).alias("leaked_pairs"),
            F.count("*").alias("leaked_purchases"),
        ),
    ]
    summary_df = merge_summaries(summaries, by=[])
    *overlap_cols, leaked_pairs_col, leaked_purchases_col = summary_df.columns
    return summary_df.select(
        *overlap_cols,
        train_share.alias("train_customer_share"),
        leaked_pairs_col,
        leaked_purchases_col,
    )


def denormalise_labels(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Join labels, customers, products and purchases into one wide table. Pairs with repeat purchases fan out.

    Writes the table, the row counts before and after the join, and the null count of each column.
    """
    shop = Shop.open(spark, data_dir)
    workspace = Workspace(spark, work_dir)
    inputs = {
        name: shop.table(name)
        for name in ("labels_training", "customers", "products", "purchases")
    }
    wide_df = workspace.table("denormalised_labels").write(
        audits.denormalise(*inputs.values())
    )
    row_counts = {
        name: table.agg(F.count("*").alias("row_count"))
        for name, table in (inputs | {"result": wide_df}).items()
    }
    run_concurrently(
        spark,
        [
            lambda: workspace.table("denormalised_row_counts").write(
                union_with_tag(row_counts, "table_name")
            ),
            lambda: workspace.table("denormalised_null_counts").write(
                audits.count_nulls(wide_df)
            ),
        ],
    )
    return wide_df


def label_view_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls per column after left-joining views to labels. A null ``viewed_at`` marks a label with no view."""
    shop = Shop.open(spark, data_dir)
    return audits.count_nulls(audits.left_join_events(shop.labels_training, shop.views))


def undated_product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales of products whose listing date is marked missing."""
    shop = Shop.open(spark, data_dir)
    return audits.get_product_purchases(
        audits.get_undated_products(shop.products), shop.purchases
    )


def undated_product_first_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first view time of each product whose listing date is marked missing."""
    shop = Shop.open(spark, data_dir)
    return audits.get_first_views(
        audits.get_undated_products(shop.products), shop.views
    )


def pair_timeline(
    spark: SparkSession,
    data_dir: str,
    customer_id: int | None = None,
    product_id: int | None = None,
) -> DataFrame:
    """Return time-ordered views and purchases for pairs that have both, optionally filtered by customer or product."""
    shop = Shop.open(spark, data_dir)
    predicate = F.lit(True)
    for name, value in zip(PAIR_KEY, (customer_id, product_id)):
        if value is not None:
            predicate &= F.col(name) == value
    return pair_steps(
        shop.views.filter(predicate), clean_purchases(shop.purchases).filter(predicate)
    )
