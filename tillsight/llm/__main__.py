"""Command-line interface for the corpus preprocessing jobs."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tillsight.cli import add_commands, run_job
from tillsight.llm import jobs

COMMANDS = (
    jobs.url_verdicts,
    jobs.toxicity_scores,
    jobs.language_model_scores,
    jobs.near_duplicate_components,
    jobs.edit_distance_classes,
    jobs.repeat_report,
    jobs.contamination_report,
    jobs.formatted_conversations,
    jobs.shard_manifest,
    jobs.packing_manifest,
    jobs.packed_sequences,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m tillsight.llm", description="Corpus preparation on Spark."
    )
    add_commands(parser, {job.__name__: job for job in COMMANDS})
    run_job(parser.parse_args(argv), spark)


if __name__ == "__main__":
    main()
