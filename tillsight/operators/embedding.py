"""PCA brand embeddings, in which brands with a similar product mix and pricing are close together."""

import json

import numpy as np
from pyspark.ml.feature import PCA, StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.mllib.linalg.distributed import RowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.functions.statistics import snap_to_zero
from tillsight.operators.catalogue import compute_brand_type_stats, get_distinct_codes
from tillsight.operators.totals import with_row_number
from tillsight.session import checkpoint_dataframe, run_concurrently

NUM_COMPONENTS = 5

# MLlib's PCA decomposes the full covariance matrix on one machine. Above this many dimensions, use its truncated
# SVD, which gives the same components using only products with the distributed row matrix.
_MAX_COVARIANCE_DIMENSIONS = 1_000


def component_names(num_components: int = NUM_COMPONENTS) -> list[str]:
    return [f"brand_pca_{i}" for i in range(num_components)]


def embed_brands(
    products: DataFrame, num_components: int = NUM_COMPONENTS
) -> DataFrame:
    """Project each brand's centred profile onto the top principal components.

    The profile has two values per product type, from ``compute_brand_type_stats``. Each component's
    largest-magnitude loading is made positive, so signs are deterministic across runs. Missing and
    zero-variance components are set to 0.
    """
    spark = products.sparkSession
    order_by = [F.col("product_type")]
    types, brands, brand_type_stats = run_concurrently(
        spark,
        [
            lambda: checkpoint_dataframe(
                with_row_number(
                    get_distinct_codes(products, "product_type"),
                    [],
                    order_by,
                    "type_no",
                )
            ),
            lambda: checkpoint_dataframe(get_distinct_codes(products, "brand")),
            lambda: compute_brand_type_stats(products),
        ],
    )
    type_count, brand_count = run_concurrently(spark, [types.count, brands.count])
    output_cols = component_names(num_components)
    k = min(num_components, 2 * type_count, brand_count - 1)
    zeros = {name: F.lit(0.0) for name in output_cols}
    if k < 1:
        return brands.withColumns(zeros)

    entries = F.collect_list(
        F.struct("type_no", F.array("catalogue_share", "median_price_z"))
    )
    stats_by_brand = (
        brand_type_stats.join(types, "product_type")
        .groupBy("brand")
        .agg(F.map_from_entries(entries).alias("sold"))
    )
    sparse_profiles = checkpoint_dataframe(brands.join(stats_by_brand, "brand", "left"))
    dense_profiles = sparse_profiles.select(
        array_to_vector(_dense_profile(type_count)).alias("profile")
    )
    loadings, mean = run_concurrently(
        spark,
        [
            lambda: _compute_pca_loadings(dense_profiles, 2 * type_count, k),
            lambda: dense_profiles.agg(Summarizer.mean(F.col("profile")))
            .first()[0]
            .toArray(),
        ],
    )
    principal_axes = (
        loading * np.sign(loading[np.abs(loading).argmax()]) for loading in loadings.T
    )
    # Subtracting the projected mean is equivalent to centring, and keeps the profiles sparse.
    projections = {
        name: snap_to_zero(_project(axis) - float(mean @ axis))
        for name, axis in zip(output_cols, principal_axes)
    }
    return sparse_profiles.withColumns(zeros | projections).select(
        "brand", *output_cols
    )


def _dense_profile(type_count: int) -> Column:
    def get_type_stats(type_no: Column) -> Column:
        return F.coalesce(F.try_element_at("sold", type_no), F.lit([0.0, 0.0]))

    return F.flatten(
        F.transform(
            F.sequence(F.lit(1), F.lit(type_count).cast("bigint")), get_type_stats
        )
    )


def _compute_pca_loadings(
    profiles: DataFrame, num_dimensions: int, num_components: int
) -> np.ndarray:
    """Return the top principal components as the columns of a matrix."""
    if num_dimensions <= _MAX_COVARIANCE_DIMENSIONS:
        return PCA(k=num_components, inputCol="profile").fit(profiles).pc.toArray()
    scaler = StandardScaler(
        withMean=True, withStd=False, inputCol="profile", outputCol="centred"
    ).fit(profiles)
    if not scaler.std.numNonzeros():
        return np.empty((num_dimensions, 0))
    centred = MLUtils.convertVectorColumnsFromML(
        scaler.transform(profiles).select("centred")
    )
    return (
        RowMatrix(checkpoint_dataframe(centred)).computeSVD(num_components).V.toArray()
    )


def _project(loading: np.ndarray) -> Column:
    weights_by_type = F.from_json(
        F.lit(json.dumps(loading.reshape(-1, 2).tolist())), "array<array<double>>"
    )

    def add_weighted_entry(acc: Column, entry: Column) -> Column:
        weights = F.get(weights_by_type, entry["key"].cast("int") - 1)
        return acc + entry["value"][0] * weights[0] + entry["value"][1] * weights[1]

    return F.coalesce(
        F.aggregate(
            F.array_sort(F.map_entries("sold")), F.lit(0.0), add_weighted_entry
        ),
        F.lit(0.0),
    )
