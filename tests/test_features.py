"""Tests for feature tables: hand-computed values, data leakage, and logic that cannot be expressed in SQL."""

import math
from datetime import datetime
from decimal import Decimal

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.awkward_shop import edge_case_rows
from tests.support import (
    assert_same_rows,
    executed_plans,
    index_by_key,
    run_sql,
    mark_latest_version_incomplete,
    list_versions,
    write_tables,
)
from tillsight.defaults import CUTOFF, PAIR_KEY
from tillsight.models.datasets import FoldStore, select_split, get_or_build_features
from tillsight.operators.correlations import pairwise_correlations
from tillsight.operators.embedding import component_names
from tillsight.operators.features import IMPROVED, INITIAL
from tillsight.operators.frames import create_small_df
from tillsight.operators.items import estimate_audience
from tillsight.operators.scaling import Scaling
from tillsight.plans import exploration, features, features_sql, loading
from tillsight.sources.shop import Shop

WORKED_EXAMPLE = {
    "customers": [
        (1, True, "UK", 1990, False),
        (2, False, "France", 1985, False),
        (3, True, None, 2000, True),
        (4, True, "Spain", 1900, False),
    ],
    "products": [
        (10, "A", "shoe", "19.99", True, "2016-12-01 00:00:00"),
        (11, "A", "shoe", "30.00", False, "2016-12-03 00:00:00"),
        (12, "A", "sock", "10.00", True, "\\N"),
        (13, "B", "sock", "0.00", False, "\\N"),
        (14, "C", "coat", "600.00", True, "2017-01-31 12:00:00"),
    ],
    "purchases": [
        (1, 10, "19.99", None, "2016-12-05 10:00:00"),
        (1, 11, "30.00", None, "2016-12-05 10:00:00"),
        (1, 10, "15.00", "Student", "2016-12-07 09:00:00"),
        (3, 10, "19.99", None, "2016-12-20 08:00:00"),
        (9, 13, "0.00", None, "2016-12-21 08:00:00"),
        (2, 12, "10.00", None, "2016-12-31 23:59:59.5"),
        (1, 11, "30.00", None, "2017-01-10 12:10:00"),
        (2, 14, "600.00", None, "2017-01-31 18:05:00"),
    ],
    "product_views": [
        (*pair, "2017-01-04 09:00:00", 1, 0, 0, 0, 0)
        for pair in [
            (1, 10),
            (1, 11),
            (1, 11),
            (1, 12),
            (2, 12),
            (2, 14),
            (9, 13),
            (3, 11),
        ]
    ],
    "labels_training": [
        (1, 10, False),
        (1, 11, True),
        (1, 12, False),
        (2, 12, False),
        (2, 14, True),
        (9, 13, False),
    ],
    "labels_predict": [(3, 11, None)],
}


@pytest.fixture(scope="module")
def improved(spark, awkward_dir):
    return features.build_improved_features(spark, awkward_dir)


def test_features_match_hand_computed_values(spark, tmp_path):
    data_dir = write_tables(tmp_path, **WORKED_EXAMPLE)
    products = index_by_key(loading.clean_products(spark, data_dir), "product_id")
    assert (products[12].date_on_site, products[12].date_source) == (
        datetime(2016, 12, 2),
        "brand",
    )
    assert (products[13].date_on_site, products[13].date_source) == (
        datetime(2016, 12, 17, 3),
        "overall",
    )

    rows_by_pair = index_by_key(
        features.build_improved_features(spark, data_dir), *PAIR_KEY
    )
    expected = {
        (1, 10): {
            "days_on_site": -62,
            "type_view_count": 3,
            "brand_view_count": 4,
            "product_log_popularity": -0.301030,
            "brand_log_popularity": -0.124939,
            "total_purchases": 3,
            "on_sale_share": 0.666667,
            "brand_affinity": 1,
            "price_to_type": -0.707107,
            "brand_female_share": 0.8,
            "type_spend": -0.547510,
        },
        (2, 14): {
            "product_log_popularity": -0.602060,
            "price_to_type": 0,
            "type_price_index": 1.154195,
            "type_spend": 0,
        },
        (9, 13): {
            "is_female": 0,
            "year_of_birth": 1987,
            "country_unknown": True,
            "brand_female_share": 0,
        },
    }
    for pair, values in expected.items():
        assert {name: rows_by_pair[pair][name] for name in values} == pytest.approx(
            values, abs=1e-6
        )


def test_feature_sets_have_expected_sizes():
    assert (len(INITIAL.inputs), len(IMPROVED.inputs)) == (29, 32)


def test_improved_features_match_sql_and_embedding(
    spark, awkward_dir, awkward_shop, improved
):
    embedding_cols = component_names()
    assert_same_rows(
        improved.drop(*embedding_cols),
        run_sql(awkward_dir, features_sql.IMPROVED_FEATURES_WITHOUT_EMBEDDING),
    )
    product_embeddings_df = awkward_shop.products.join(
        features.brand_embedding(spark, awkward_dir), "brand"
    )
    expected_df = (
        improved.select(*PAIR_KEY)
        .join(product_embeddings_df, "product_id", "left")
        .select(*PAIR_KEY, *embedding_cols)
        .fillna(0.0)
    )
    assert_same_rows(improved.select(*PAIR_KEY, *embedding_cols), expected_df)


def test_outcomes_and_prediction_pairs_do_not_leak_into_training_rows(
    spark, tmp_path, improved
):
    tables = edge_case_rows()
    tables["purchases"] = [row for row in tables["purchases"] if row[-1] < CUTOFF] + [
        (5, 14, Decimal(9), None, CUTOFF)
    ]
    tables["labels_predict"] = [(14, 10, None)]
    modified_df = features.build_improved_features(
        spark, write_tables(tmp_path, **tables)
    )
    assert_same_rows(
        select_split(modified_df, "train"), select_split(improved, "train")
    )


def test_stored_features_and_scaling_are_reused(spark, awkward_dir, workspace):
    unscaled_df = features.build_initial_features(spark, awkward_dir, workspace.path)
    scaled_df = features.standardise_features(spark, awkward_dir, workspace.path)
    assert len(list_versions(workspace.folder("features_initial"))) == 1
    assert_same_rows(
        Scaling.from_frame(workspace.table("scaling").read()).apply(unscaled_df),
        scaled_df,
    )


def test_stored_features_are_rebuilt_when_source_table_changes(
    spark, workspace, tmp_path
):
    data_dir = write_tables(tmp_path / "tables", **WORKED_EXAMPLE)
    features.build_initial_features(spark, data_dir, workspace.path)
    write_tables(
        tmp_path / "tables",
        **WORKED_EXAMPLE | {"labels_predict": [(4, 10, None), (4, 12, None)]},
    )
    rebuilt_df = features.build_initial_features(spark, data_dir, workspace.path)
    assert set(index_by_key(select_split(rebuilt_df, "predict"), *PAIR_KEY)) == {
        (4, 10),
        (4, 12),
    }


def test_training_features_do_not_require_prediction_pairs(spark, workspace, tmp_path):
    data_dir = write_tables(tmp_path / "tables", **WORKED_EXAMPLE)
    (tmp_path / "tables" / "labels_predict.parquet").unlink()
    assert (
        get_or_build_features(
            Shop.open(spark, data_dir), workspace, INITIAL, ["train"]
        ).count()
        == 6
    )


def test_each_fold_is_fitted_on_its_own_train_customers(
    spark, awkward_dir, awkward_shop, workspace, tmp_path
):
    summary_df = features.build_fold_datasets(spark, awkward_dir, workspace.path)
    mark_latest_version_incomplete(workspace.folder("folds_improved/fold_1"))
    fold_store = FoldStore.reopen(awkward_shop, workspace)
    datasets = fold_store.datasets(IMPROVED)
    assert [
        len(list_versions(workspace.folder(f"folds_improved/fold_{fold}")))
        for fold in datasets
    ] == [1, 2, 1]

    tables = edge_case_rows()
    labels = tables["labels_training"]
    fold_by_customer = dict(
        fold_store.assignment.select("customer_id", "fold").collect()
    )
    assert summary_df.count() == 3 * len(labels)
    for fold, fold_df in datasets.items():
        assert all(f"/fold_{fold}/" in path for path in fold_df.inputFiles())
        validation_labels = [row for row in labels if fold_by_customer[row[0]] == fold]
        assert sorted(
            select_split(fold_df, "valid").select(*PAIR_KEY, "purchased").collect()
        ) == sorted(validation_labels)

        tables["labels_training"] = [
            row for row in labels if row not in validation_labels
        ]
        tables["labels_predict"] = [(*row[:2], None) for row in validation_labels]
        data_dir = write_tables(tmp_path / f"fold_{fold}", **tables)
        expected = run_sql(
            data_dir, features_sql.IMPROVED_FEATURES_WITHOUT_EMBEDDING
        ).drop(["data_split", "purchased"])
        assert_same_rows(fold_df.select(*expected.column_names), expected)


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_brand_embedding_matches_numpy_svd(spark, request, tables):
    assert_embedding_matches_numpy(spark, request.getfixturevalue(tables))


def test_brand_profile_and_embedding_handle_high_cardinality_product_types(
    spark, tmp_path
):
    data_dir = write_tables(tmp_path)
    products_sql = """SELECT range AS product_id, floor(sqrt(hash(range) % 64))::VARCHAR AS brand,
                         (range % 5001)::VARCHAR AS product_type, (hash(-range) % 9999991)::DECIMAL(12, 2) AS price
                  FROM range(15003)"""
    pq.write_table(run_sql(data_dir, products_sql), f"{data_dir}/products.parquet")
    assert_same_rows(
        features.brand_type_profile(spark, data_dir),
        run_sql(data_dir, features_sql.BRAND_TYPE_PROFILE),
    )
    assert_embedding_matches_numpy(spark, data_dir)


def assert_embedding_matches_numpy(spark, data_dir):
    long_profile = run_sql(data_dir, features_sql.BRAND_TYPE_PROFILE).to_pandas()
    profile = long_profile.pivot(index="brand", columns="product_type")
    centred = profile.to_numpy() - profile.to_numpy().mean(axis=0)
    components = np.linalg.svd(centred, full_matrices=False)[2][:5]
    components *= np.sign(components[range(5), np.abs(components).argmax(axis=1)])[
        :, None
    ]

    actual = index_by_key(features.brand_embedding(spark, data_dir), "brand")
    assert len(actual) == len(profile)
    assert np.array([actual[brand][1:] for brand in profile.index]) == pytest.approx(
        centred @ components.T, abs=1e-8
    )


@pytest.mark.parametrize(
    ("products", "varying_components"),
    [
        ([], 0),
        ([("A", "x", 1), ("A", "x", 2)], 0),
        ([("A", None, 1), ("B", None, 2)], 0),
        ([("A", "x", 1), ("B", "x", 1), ("C", "y", 2)], 0),
        ([("A", "x", 1), ("B", "x", 2), ("C", "x", 4), ("D", "x", 8)], 1),
    ],
)
def test_components_without_variance_are_zero(
    spark, tmp_path, products, varying_components
):
    data_dir = write_tables(
        tmp_path, products=[(i, *row, None, None) for i, row in enumerate(products)]
    )
    embeddings = features.brand_embedding(spark, data_dir).collect()
    assert len(embeddings) == len({row[0] for row in products})
    assert (
        sum(any(row[name] != 0 for row in embeddings) for name in component_names())
        == varying_components
    )


def test_small_audience_estimates_are_exact(spark, awkward_dir):
    expected = run_sql(awkward_dir, features_sql.EXACT_ITEM_AUDIENCE)
    assert_same_rows(features.approx_item_audience(spark, awkward_dir), expected)


def test_large_audience_estimates_are_within_tolerance_and_ignore_duplicates(
    spark, awkward_shop
):
    views_df = spark.range(200_000).select(
        F.col("id").alias("customer_id"), (10 + F.col("id") % 2).alias("product_id")
    )
    estimates_df = estimate_audience(views_df, views_df.limit(0), awkward_shop.products)
    for row in estimates_df.collect():
        expected_viewers = 100_000 if row.item_level == "product" else 200_000
        assert (row.viewers, row.buyers) == (
            pytest.approx(expected_viewers, rel=0.05),
            0,
        )
    duplicated_df = views_df.union(views_df).repartition(5)
    assert_same_rows(
        estimate_audience(duplicated_df, views_df.limit(0), awkward_shop.products),
        estimates_df,
    )


def assert_correlations_match_pandas(actual, df):
    numeric_pdf = df.toArrow().to_pandas().astype(float)
    expected = numeric_pdf.corr()
    not_null = numeric_pdf.notna()
    assert len(actual) == math.comb(len(df.columns) + 1, 2)
    for (a, b), row in actual.items():
        complete_pdf = numeric_pdf[not_null[a] & not_null[b]]
        assert a <= b and row.row_count == len(complete_pdf)
        has_variance = complete_pdf[a].nunique() > 1 and complete_pdf[b].nunique() > 1
        assert row.correlation == (
            pytest.approx(expected[a][b], abs=1e-7) if has_variance else None
        )


def test_feature_correlations_match_pandas(spark, awkward_dir, improved, workspace):
    actual = index_by_key(
        exploration.feature_correlations(spark, awkward_dir, workspace.path),
        "feature_a",
        "feature_b",
    )
    assert_correlations_match_pandas(
        actual, select_split(improved, "train").drop(*PAIR_KEY)
    )
    label_correlations = index_by_key(
        exploration.label_correlations(spark, awkward_dir, workspace.path),
        "feature_name",
    )
    assert set(label_correlations) == set(IMPROVED.inputs)
    assert label_correlations["type_spend"].correlation == pytest.approx(
        actual["purchased", "type_spend"].correlation
    )


@pytest.mark.parametrize("size", [0, 1, 40])
def test_correlations_handle_nulls_constants_and_large_offsets(spark, size):
    # ``partly`` varies overall, but is constant on the rows where ``sparse`` is non-null.
    rows = [
        (1e9 + i, 0.1, None, i * i if i % 3 == 0 else None, 0.3 if i % 3 == 0 else i)
        for i in range(size)
    ]
    df = create_small_df(
        spark,
        rows,
        "large double, constant double, absent double, sparse double, partly double",
    )
    actual = index_by_key(
        pairwise_correlations(df, df.columns), "feature_a", "feature_b"
    )
    assert_correlations_match_pandas(actual, df)


def test_pairs_are_joined_to_products_once_for_all_folds(
    spark, awkward_shop, workspace
):
    with executed_plans(spark) as operators:
        datasets = FoldStore(awkward_shop, workspace).datasets(INITIAL)
    assert len(datasets) == 3
    assert sum("FullOuter" in operator for operator in operators) == 1
