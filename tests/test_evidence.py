"""Tests for the source data used to build features."""

from tests.support import executed_plans, session_setting
from tillsight.models.datasets import get_or_build_training_features


def test_feature_build_cleans_raw_catalogue_only_once(spark, awkward_shop, workspace):
    with session_setting(
        spark, "spark.sql.maxMetadataStringLength", 1_000
    ), executed_plans(spark) as operators:
        get_or_build_training_features(awkward_shop, workspace)
    scans = [
        line
        for line in operators
        if line.startswith("FileScan") and "/products.parquet" in line
    ]
    # One cleaning pass takes three scans: the products, the mean listing time per brand and the overall mean.
    assert 0 < len(scans) <= 3
