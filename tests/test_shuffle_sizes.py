"""Tests that jobs shuffle only the rows and columns they need and keep partition sizes bounded."""

import re
from datetime import date
from tillsight import session
from tillsight.models.learners import BoostedTrees
from tillsight.operators.cleaning import clean_catalogue
from tillsight.plans.features import view_counts

INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def shuffled_columns(node):
    """Return the set of column names for each shuffle exchange in a physical plan."""
    node_columns = (
        [set(node.schema().fieldNames())] if node.nodeName() == "Exchange" else []
    )
    children = node.children()
    return node_columns + [
        names
        for index in range(children.size())
        for names in shuffled_columns(children.apply(index))
    ]


def partition_counts(df):
    return {
        int(count)
        for count in re.findall(
            r"Exchange hashpartitioning\(.*, (\d+)\)", get_physical_plan(df)
        )
    }


def test_shuffle_partitions_scale_with_input_size_unless_overridden(
    spark, awkward_dir, monkeypatch
):
    new_session = spark.newSession()
    with monkeypatch.context() as patch:
        patch.setattr(session, "_INPUT_BYTES_PER_PARTITION", 100)
        assert min(partition_counts(view_counts(new_session, awkward_dir))) > 20
    assert partition_counts(view_counts(new_session, awkward_dir)) == {
        session.get_shuffle_partitions(new_session)
    }
    new_session.conf.set(INITIAL_PARTITIONS, "5")
    assert partition_counts(view_counts(new_session, awkward_dir)) == {5}
