"""Tests for metrics on worked examples and for evaluation jobs that have no SQL equivalent."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    executed_plans,
    index_by_key,
    run_sql,
    session_setting,
    write_csv_files,
)
from tillsight.defaults import PAIR_KEY, SEED
from tillsight.functions.randomness import random_below
from tillsight.functions.statistics import correct_prior
from tillsight.operators import metrics
from tillsight.operators.frames import create_small_df, union_with_tag
from tillsight.plans import evaluation, evaluation_sql
from tillsight.sources.shop import Shop


@pytest.fixture(scope="module")
def worked(spark):
    scores_by_customer = {
        1: [(0.9, True), (0.8, False), (0.7, True)],
        2: [(0.5, True), (0.5, False), (0.5, False), (0.5, False)],
        3: [(0.6, False), (0.1, False)],
    }
    rows = [
        (customer, i, *row)
        for customer, scores in scores_by_customer.items()
        for i, row in enumerate(scores)
    ]
    return create_small_df(
        spark,
        rows,
        "customer_id bigint, product_id bigint, score double, purchased boolean",
    )


def test_average_precision_groups_tied_scores(worked):
    result = index_by_key(
        metrics.average_precision(worked, ["customer_id"]), "customer_id"
    )
    assert [result[customer].avg_precision for customer in (1, 2, 3)] == [
        pytest.approx(5 / 6),
        0.25,
        None,
    ]


def test_mean_ap_does_not_group_by_score_for_unskewed_customers(spark, worked):
    with executed_plans(spark) as operators:
        assert metrics.mean_average_precision(worked).first().mean_ap == pytest.approx(
            13 / 24
        )
    aggregates = [line for line in operators if line.startswith("HashAggregate")]
    assert aggregates and not any("score#" in line for line in aggregates)


def test_standard_metrics_match_worked_example(worked):
    expected = [
        9,
        3,
        13 / 24,
        (1 + 2 / 3 + 3 / 8) / 3,
        1 / 2,
        2 / 3,
        4 / 7,
        2 / 3,
        2 / 3,
    ]
    assert list(metrics.standard_metrics(worked, []).first()) == pytest.approx(expected)


def test_prior_correction_changes_threshold_metrics_but_not_rankings(worked):
    corrected_df = worked.withColumn(
        "score", correct_prior(F.col("score"), true_prior=0.02, sampled_prior=0.5)
    )
    report_df = metrics.standard_metrics(
        union_with_tag({"raw": worked, "corrected": corrected_df}, "scale"), ["scale"]
    )
    comparison = index_by_key(
        metrics.pivot_metrics(report_df, [], "scale", ["raw", "corrected"]), "metric"
    )
    assert comparison["mean_ap"].raw == pytest.approx(comparison["mean_ap"].corrected)
    assert (comparison["recall_score"].raw, comparison["recall_score"].corrected) == (
        pytest.approx(2 / 3),
        0,
    )


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir", "empty_dir"])
def test_baselines_match_mean_ap_of_constant_and_random_scores(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    labels_df = Shop.open(spark, data_dir).labels_training
    constant_baseline, random_baseline = (
        metrics.mean_average_precision(labels_df.withColumn("score", score)).first()
        for score in (F.lit(0.0), random_below(2, SEED, "coin", *PAIR_KEY))
    )
    expected = (
        constant_baseline.buyers,
        pytest.approx(constant_baseline.mean_ap),
        pytest.approx(random_baseline.mean_ap),
    )
    assert tuple(evaluation.dummy_baselines(spark, data_dir).first()) == expected


def test_fold_baselines_aggregate_to_overall_baselines(spark, small_dir):
    overall = evaluation.dummy_baselines(spark, small_dir).first()
    folds = evaluation.fold_baselines(spark, small_dir).collect()
    assert sum(fold.buyers for fold in folds) == overall.buyers
    weighted_mean_ap = (
        sum(fold.buyers * fold.random_mean_ap for fold in folds) / overall.buyers
    )
    assert weighted_mean_ap == pytest.approx(overall.random_mean_ap)


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_approx_quantile_bins_have_edges_within_tolerance_and_exact_counts(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    scored_pdf = run_sql(
        data_dir, f"{evaluation_sql.build_evaluation_ctes()} FROM scored ORDER BY score"
    ).to_pandas()
    bins = index_by_key(
        evaluation.approx_quantile_calibration(spark, data_dir), "model_name", "bin_no"
    )
    assert len(bins) == 100 * scored_pdf.model_name.nunique()
    for model_name, model_pdf in scored_pdf.groupby("model_name"):
        scores, lower_edge = list(model_pdf.score), -1.0
        assert bins[model_name, 100].upper_edge == scores[-1]
        for k in range(1, 101):
            bin_row = bins[model_name, k]
            target_rank = k * len(scores) / 100
            tolerance = 0.001 * len(scores) + 1
            assert lower_edge <= bin_row.upper_edge and bin_row.upper_edge in scores
            upper_edge = bin_row.upper_edge
            assert (
                bisect_left(scores, upper_edge) - tolerance
                <= target_rank
                <= bisect_right(scores, upper_edge) + tolerance
            )
            bin_pdf = model_pdf[
                (model_pdf.score > lower_edge) & (model_pdf.score <= bin_row.upper_edge)
            ]
            assert (bin_row.pair_count, bin_row.positive_count) == (
                len(bin_pdf),
                bin_pdf.bought.sum(),
            )
            assert bin_row.mean_score == (
                pytest.approx(bin_pdf.score.mean()) if len(bin_pdf) else None
            )
            lower_edge = bin_row.upper_edge


def test_top_products_use_partial_window_limit_or_fall_back_to_slicing(
    spark, awkward_dir, tiny_slices
):
    top_products_df = evaluation.top_products_per_customer(spark, awkward_dir, places=5)
    assert "Partial" in top_products_df._jdf.queryExecution().executedPlan().toString()
    expected = top_products_df.toArrow()
    with session_setting(spark, "spark.sql.optimizer.windowGroupLimitThreshold", 2):
        assert_same_rows(
            evaluation.top_products_per_customer(spark, awkward_dir, places=5), expected
        )


def test_analyses_predictions_from_csv(spark, awkward_dir, workspace, tmp_path):
    path = write_csv_files(awkward_dir, tmp_path / "csv", ["logged_scores"])
    analysis_df = evaluation.analyse_test_predictions(
        spark, awkward_dir, path, workspace.path
    )
    report = index_by_key(analysis_df, "model_name", "metric")
    metric_values = {key: row.metric_value for key, row in report.items()}
    expected = run_sql(awkward_dir, evaluation_sql.METRIC_REPORT).to_pylist()

    assert len(report) == 11 * len(expected)
    for expected_row in expected:
        assert (
            metric_values[expected_row["model_name"], "pairs"]
            == expected_row["pair_count"]
        )
        assert metric_values[expected_row["model_name"], "mean_ap"] == pytest.approx(
            expected_row["mean_ap"]
        )
    assert (
        metric_values["no buyers", "hit_at_3"],
        metric_values["only buyers", "hit_at_1"],
    ) == (None, 1)
    pairs_above_half = sum(
        value
        for (_, metric), value in metric_values.items()
        if metric == "pairs_above_half"
    )
    assert workspace.table("likely_purchases").read().count() == pairs_above_half
