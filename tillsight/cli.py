"""Command-line interface. Each job is a subcommand whose arguments are derived from its signature."""

import argparse
import inspect
import json
import typing
from collections.abc import Callable, Mapping, Sequence
from dataclasses import fields, replace
from datetime import date, datetime
from types import NoneType, UnionType
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tillsight.models.learners import BoostedTrees, Learner
from tillsight.models.training import RESAMPLERS
from tillsight.plans import (
    auditing,
    cold_start,
    evaluation,
    exploration,
    features,
    loading,
    modelling,
    refreshing,
    retraining,
    sampling,
)
from tillsight.session import build_session
from tillsight.streaming import jobs as streaming

_PREPARATION_MODULES = (loading, auditing, exploration, features, sampling)
_PREDICTION_MODULES = (
    modelling,
    cold_start,
    evaluation,
    retraining,
    refreshing,
    streaming,
)

type Jobs = Mapping[str, Callable[..., DataFrame]]

JOBS: Jobs = {
    name: job
    for module in (*_PREPARATION_MODULES, *_PREDICTION_MODULES)
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}

# Model parameters are built from the model options rather than exposed directly as CLI arguments.
_MODEL_PARAMETERS = {
    "learner",
    "learners",
    "recipe",
    "grid",
    "trial_count",
    "extension",
}
_HELP = {
    "data_dir": "the folder that holds the Parquet tables",
    "raw_dir": "the folder that holds the six raw CSV files",
    "staged_dir": "where the cleaned tables are stored",
    "views_dir": "the folder in which Parquet files of views arrive",
    "purchases_dir": "the folder in which Parquet files of purchases arrive (default: the shop's own table)",
    "multi_line": "the raw tables whose quoted fields may hold line breaks; each of their files is read by one task",
    "model_dir": "the folder of a stored model",
    "work_dir": "where the job stores its stages; give the same folder again to resume",
    "cutoff": "purchases before this moment are history (default: %(default)s)",
    "as_of": "days on the site are counted from this moment (default: %(default)s)",
    "interval": "keep running, with a batch this often, such as '10 seconds'",
}
_PARSERS = {date: date.fromisoformat, datetime: datetime.fromisoformat}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    run_job(build_parser().parse_args(argv), spark)


def run_job(options: argparse.Namespace, spark: SparkSession | None = None) -> None:
    spark = spark or build_session(options.master, dict(options.conf))
    try:
        result_df = options.job(spark, **job_arguments(options))
    except FileNotFoundError as exc:
        raise SystemExit(f"tillsight: {exc}") from exc
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(options.show, truncate=False)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillsight", description="Purchase-propensity analytics on Spark."
    )
    add_commands(parser, JOBS)
    return parser


def add_commands(parser: argparse.ArgumentParser, jobs: Jobs) -> None:
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in jobs.items():
        doc = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0].replace("%", "%%"), description=doc
        )
        subparser.set_defaults(job=job)
        parameters = _parameters(job)
        for parameter in parameters.values():
            if parameter.name not in _MODEL_PARAMETERS:
                _add_parameter(subparser, parameter)
        if parameters.keys() & _MODEL_PARAMETERS:
            _add_model_options(subparser, parameters)
        subparser.add_argument(
            "--output",
            help="write the result as Parquet to this new folder instead of showing it",
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="how many rows to show"
        )
        subparser.add_argument(
            "--master", help="the Spark master, if spark-submit does not set one"
        )
        subparser.add_argument(
            "--conf",
            type=_setting,
            action="append",
            default=[],
            help="a Spark setting, as KEY=VALUE",
        )


def job_arguments(options: argparse.Namespace) -> dict[str, Any]:
    """Build the job's keyword arguments. Models use their full-size defaults unless overridden by CLI options."""
    parameters = _parameters(options.job)
    kwargs = {
        name: getattr(options, name)
        for name in parameters
        if name not in _MODEL_PARAMETERS
    }
    if "learner" in parameters:
        kwargs["learner"] = _configure_learner(parameters["learner"].default, options)
    if "learners" in parameters:
        learners = parameters["learners"].default
        kwargs["learners"] = {
            name: _configure_learner(learner, options)
            for name, learner in learners.items()
        }
    if "recipe" in parameters:
        recipe = parameters["recipe"].default
        kwargs["recipe"] = replace(
            _apply_overrides(recipe, options),
            learner=_configure_learner(recipe.learner, options),
        )
    if "grid" in parameters:
        grid = options.grid or parameters["grid"].default
        kwargs["grid"] = (
            grid | {"tree_count": [options.tree_count]} if options.tree_count else grid
        )
        kwargs["trial_count"] = options.trials or parameters["trial_count"].default
    return kwargs


def _setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form KEY=VALUE")
    return key, value


def _parameters(job: Callable) -> dict[str, inspect.Parameter]:
    return {
        name: parameter
        for name, parameter in inspect.signature(job).parameters.items()
        if name != "spark"
    }


def _add_parameter(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    arg_type, flag = parameter.annotation, "--" + parameter.name.replace("_", "-")
    if isinstance(arg_type, UnionType):
        arg_type = [
            member for member in typing.get_args(arg_type) if member is not NoneType
        ][-1]
    if parameter.default is parameter.empty:
        subparser.add_argument(
            parameter.name,
            type=_PARSERS.get(arg_type, arg_type),
            help=_HELP.get(parameter.name),
        )
    elif arg_type is bool:
        subparser.add_argument(flag, action="store_true")
    else:
        is_sequence = typing.get_origin(arg_type) is Sequence
        arg_type = typing.get_args(arg_type)[0] if is_sequence else arg_type
        parse = _PARSERS.get(arg_type, arg_type)
        nargs = "+" if is_sequence else None
        help_text = _HELP.get(
            parameter.name,
            None if parameter.default is None else "default: %(default)s",
        )
        subparser.add_argument(
            flag, type=parse, nargs=nargs, default=parameter.default, help=help_text
        )


def _add_model_options(
    subparser: argparse.ArgumentParser, parameters: dict[str, inspect.Parameter]
) -> None:
    group = subparser.add_argument_group("model")
    if "grid" in parameters:
        group.add_argument(
            "--grid",
            type=json.loads,
            help='values to try, as JSON: {"max_depth": [2, 6]}',
        )
        group.add_argument("--trials", type=int, help="how many settings to try")
        group.add_argument(
            "--tree-count", type=int, help="give every trial this many trees"
        )
        group.add_argument("--seed", type=int)
    else:
        for field in fields(BoostedTrees):
            group.add_argument("--" + field.name.replace("_", "-"), type=field.type)
    if "recipe" in parameters:
        group.add_argument("--resampler", choices=RESAMPLERS)
        group.add_argument(
            "--scale", action="store_true", help="standardise the inputs"
        )
        group.add_argument("--drop", nargs="+", help="inputs to leave out")
        group.add_argument(
            "--positive-weight",
            type=float,
            help="the weight of a purchased pair; others weigh 1",
        )


def _configure_learner(learner: Learner, options: argparse.Namespace) -> Learner:
    return _apply_overrides(
        learner.with_trees(options.tree_count) if options.tree_count else learner,
        options,
    )


def _apply_overrides[Settings](
    settings: Settings, options: argparse.Namespace
) -> Settings:
    """Return a copy of a learner or recipe with its fields overridden by any matching CLI options."""
    option_values = {
        field.name: getattr(options, field.name, None) for field in fields(settings)
    }
    overrides = {
        name: tuple(value) if isinstance(value, list) else value
        for name, value in option_values.items()
    }
    return replace(
        settings,
        **{name: value for name, value in overrides.items() if value is not None},
    )
