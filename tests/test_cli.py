"""Tests for the command-line interface."""

from dataclasses import replace
from datetime import date, datetime

import pytest

from tillsight import cli
from tillsight.models import learners, search
from tillsight.models.training import TrainingRecipe


def parse_job_arguments(command: str) -> dict:
    return cli.job_arguments(cli.build_parser().parse_args(command.split()))


def test_parameters_are_parsed_by_type():
    assert parse_job_arguments("item_popularity data --cutoff 2016-12-01")[
        "cutoff"
    ] == datetime(2016, 12, 1)
    assert parse_job_arguments("daily_batch_rescoring data --run-days 2017-01-30")[
        "run_days"
    ] == [date(2017, 1, 30)]
    assert parse_job_arguments("pair_timeline data --product-id 7") == {
        "data_dir": "data",
        "customer_id": None,
        "product_id": 7,
    }


def test_models_are_full_size_unless_overridden():
    assert (
        parse_job_arguments("train_and_score_pairs data")["learner"]
        == learners.FINAL_TREES
    )
    assert (
        parse_job_arguments("raw_files_to_submission raw work")["learner"]
        == learners.SUBMISSION_TREES
    )
    assert (
        parse_job_arguments("compare_classifiers data")["learners"]
        == learners.COMPARED_LEARNERS
    )
    assert (
        parse_job_arguments("resumable_random_search data --resume")["trial_count"]
        == search.TRIAL_COUNT
    )
    small_learner = parse_job_arguments(
        "train_and_score_pairs data --tree-count 10 --max-depth 2"
    )["learner"]
    assert small_learner == replace(
        learners.FINAL_TREES, tree_count=10, learning_rate=0.1, max_depth=2
    )
    assert parse_job_arguments("retune_served_model data --tree-count 5")[
        "grid"
    ] == search.SEARCH_GRID | {"tree_count": [5]}


def test_recipes_use_job_defaults_unless_overridden():
    recipe = parse_job_arguments(
        "cross_validate_model data --resampler smote --scale --drop on_sale"
    )["recipe"]
    assert recipe == TrainingRecipe(
        learners.BoostedTrees(tree_count=100), "smote", scale=True, drop=("on_sale",)
    )
    assert parse_job_arguments("cross_validate_model data --tree-count 3")[
        "recipe"
    ] == TrainingRecipe(learners.BoostedTrees(3))
    search_recipe = parse_job_arguments("resumable_random_search data --seed 7")[
        "recipe"
    ]
    assert search_recipe == TrainingRecipe(
        learners.BoostedTrees(seed=7), "undersample", seed=7
    )


def test_result_is_printed_or_written_to_parquet(spark, awkward_dir, tmp_path, capsys):
    cli.main(
        [
            "rolling_product_additions",
            awkward_dir,
            "--brand",
            "7",
            "--days",
            "7",
            "--show",
            "500",
        ],
        spark,
    )
    assert {"added_7_days", "chosen_brand"} <= set(
        capsys.readouterr().out.replace("|", " ").split()
    )
    cli.main(
        [
            "brand_size_thresholds",
            awkward_dir,
            "--sizes",
            "3",
            "--output",
            str(tmp_path / "out"),
        ],
        spark,
    )
    assert spark.read.parquet(str(tmp_path / "out")).collect() == [(3, 3, 3 / 8)]


def test_spark_conf_options_are_parsed():
    parser = cli.build_parser()
    assert parser.parse_args(
        "daily_sales data --conf a=1 --conf b=c=2".split()
    ).conf == [("a", "1"), ("b", "c=2")]
    with pytest.raises(SystemExit):
        parser.parse_args("daily_sales data --conf a".split())


def test_missing_input_exits_with_one_line_error(spark, awkward_dir, tmp_path):
    with pytest.raises(SystemExit, match="tillsight: No finished model"):
        cli.main(["score_pairs", awkward_dir, str(tmp_path)], spark)
