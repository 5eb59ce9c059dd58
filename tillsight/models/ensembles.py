"""Boosted trees in other forms: from plain nodes to an MLlib model, and from such a model to a SQL expression."""

import json
import re
import time
import uuid
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import SparkSession

from tillsight.operators.frames import create_small_df
from tillsight.session import run_concurrently, ensure_checkpoint_dir
from tillsight.sources import files

# The tables of MLlib's storage format for tree ensembles.
_TREE_SCHEMA = "treeID int, metadata string, weights double"
_NODE_SCHEMA = """treeID int, nodeData struct<
    id: int, prediction: double, impurity: double, impurityStats: array<double>, rawCount: bigint, gain: double,
    leftChild: int, rightChild: int,
    split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>"""
_UNKNOWN_STAT = float("nan")

# Larger ensembles take too long to plan and compile.
_MAX_SQL_NODES = 4_000
_MAX_SQL_TREES = 100
_DEBUG_NODE_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")
_SQL_UNSUPPORTED_PATTERN = re.compile(r" in \{|NaN|Infinity")
# A lambda keeps its projection out of whole-stage code generation, whose one method cannot hold the trees.
_ZERO_SQL = "aggregate(array(0D), 0D, (total, term) -> total + term)"


class Node(NamedTuple):
    """``split`` is an input's index and the largest value that goes left. A leaf has none."""

    prediction: float
    rows: int
    weight: float
    split: tuple[int, float] | None = None
    gain: float = -1.0


def to_mllib_model(
    spark: SparkSession,
    estimator: Estimator,
    trees: Sequence[Mapping[int, Node]],
    weights: Sequence[float],
    input_count: int,
) -> Model:
    """The model of ``estimator`` with these trees, whose root is 1 and whose node n has children 2n and 2n + 1.

    MLlib takes finished trees only from storage. Their impurities, which scoring does not need, are left unknown.
    """
    kind = (
        GBTClassificationModel
        if isinstance(estimator, GBTClassifier)
        else GBTRegressionModel
    )

    def metadata(name: str, settings: Mapping, **more: int) -> str:
        origin = {
            "timestamp": int(time.time() * 1000),
            "sparkVersion": spark.version,
            "uid": estimator.uid,
        }
        described = {
            "class": f"org.apache.spark.ml.{name}",
            "paramMap": settings,
            "defaultParamMap": {},
        }
        return json.dumps(described | origin | more)

    def write(name: str, rows: Sequence, schema: str) -> None:
        create_small_df(spark, rows, schema).coalesce(1).write.parquet(
            f"{folder}/{name}"
        )

    folder = f"{ensure_checkpoint_dir(spark)}/trees-{uuid.uuid4().hex}"
    settings = {
        param.name: value for param, value in estimator.extractParamMap().items()
    }
    class_name = f"{kind.__module__.removeprefix('pyspark.ml.')}.{kind.__name__}"
    of_model = metadata(
        class_name, settings, numFeatures=input_count, numTrees=len(trees)
    )
    files.write_text_atomic(spark, f"{folder}/metadata/part-00000", of_model)
    of_tree = metadata("regression.DecisionTreeRegressionModel", {})
    listed = [(tree_no, of_tree, weight) for tree_no, weight in enumerate(weights)]
    nodes = [
        (tree_no, node)
        for tree_no, tree in enumerate(trees)
        for node in _serialise_nodes(tree)
    ]
    run_concurrently(
        spark,
        [
            partial(write, "treesMetadata", listed, _TREE_SCHEMA),
            partial(write, "data", nodes, _NODE_SCHEMA),
        ],
    )
    return kind.read().session(spark).load(folder)


def _serialise_nodes(tree: Mapping[int, Node]) -> Iterator[tuple]:
    ids = {number: place for place, number in enumerate(sorted(tree))}
    for number, place in ids.items():
        node = tree[number]
        children = (ids.get(2 * number, -1), ids.get(2 * number + 1, -1))
        sums = [node.weight, node.weight * node.prediction, _UNKNOWN_STAT]
        split = (node.split[0], [node.split[1]], -1) if node.split else (-1, [], -1)
        yield place, node.prediction, _UNKNOWN_STAT, sums, node.rows, node.gain, *children, split


def build_margin_sql(model: Model, columns: Sequence[str]) -> str | None:
    """The weighted sum of the model's trees over non-null ``columns``; None unless they are a few boosted trees."""
    if not isinstance(model, GBTClassificationModel | GBTRegressionModel):
        return None
    if model.getNumTrees > _MAX_SQL_TREES or model.totalNumNodes > _MAX_SQL_NODES:
        return None
    if _SQL_UNSUPPORTED_PATTERN.search(printed := model.toDebugString):
        return None
    nodes = _DEBUG_NODE_PATTERN.finditer(printed)

    def subtree(weight: float) -> str:
        index, threshold, prediction = next(nodes).groups()
        if prediction:
            return f"{weight * float(prediction)!r}D"
        return f"if({columns[int(index)]} <= {threshold}D, {subtree(weight)}, {subtree(weight)})"

    return " + ".join([_ZERO_SQL, *map(subtree, model.treeWeights)])
