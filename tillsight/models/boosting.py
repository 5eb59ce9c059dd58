"""Histogram-based gradient boosting for large datasets, using one Spark aggregation per tree level.

MLlib caches each row as Java objects and scans every feature of every row at each level. This module caches rows
as arrays of bin indices and aggregates only the smaller child of a node, deriving its sibling by histogram
subtraction (Ke et al., 2017). Thresholds, subsamples, losses, gains and the resulting trees match MLlib's, except
that ties between splits go to the first candidate, whereas in MLlib they depend on rounding error.
"""

import math
import operator
import pickle
from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.ml import Estimator, Model
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.models import binned
from tillsight.models.binned import RESIDUAL, ROWS, WEIGHT, Block, BitField, Splits
from tillsight.models.ensembles import Node, to_mllib_model
from tillsight.models.learners import BoostedTrees
from tillsight.operators.scaling import inputs_as_array, inputs_as_doubles

# Serialise the NumPy helpers with each task, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(binned)

Sampler = Callable[[DataFrame], DataFrame]

# Below this row count, Python task startup takes longer than an MLlib pass.
MIN_ROWS = 1_500_000
# A whole tree level is aggregated at once, which takes 400 kB per feature at this depth.
_MAX_DEPTH = 10
_THRESHOLD_SAMPLE_SIZE = 10_000
_BLOCK_ROWS = 100_000
_SMALL_TASK = 500_000
_LARGE_TASK_SIZE = 8_000_000
_TASKS_PER_MERGE = 64
_TREES_PER_CHECKPOINT = 25
# Relative differences in means or gains up to this size are treated as rounding error.
_ROUNDING_TOLERANCE = 1e-9


def should_use_binned_boosting(learner: BoostedTrees, row_count: int) -> bool:
    """Return whether ``fit_boosted_trees`` supports these settings and would be faster than MLlib."""
    return (
        row_count >= MIN_ROWS
        and learner.column_subsample == 1
        and 0 < learner.max_depth <= _MAX_DEPTH
    )


def estimate_cache_bytes(
    learner: BoostedTrees, row_count: int, feature_count: int
) -> int:
    """Estimate what ``fit_boosted_trees`` caches: two copies of each row's bins, target, margin and sampling mask."""
    return (
        2
        * row_count
        * (
            feature_count
            + 16
            + (learner.tree_count // 8 if learner.subsample < 1 else 0)
        )
    )


def fit_boosted_trees(
    estimator: GBTClassifier | GBTRegressor,
    examples: DataFrame,
    size: int,
    inputs: Sequence[str],
    apply_sampler: Callable[[Sampler], DataFrame] | None = None,
) -> Model:
    """Fit ``estimator`` to all ``size`` rows of ``examples``, which has one column per feature and is read repeatedly.

    Threshold sampling and subsampling depend on row position. If partitioning or row order is non-deterministic,
    subsampling must be disabled and ``apply_sampler`` must return the rows sampled from the deterministic layout.
    """
    total_weight = (
        examples.agg(F.sum(estimator.getWeightCol())).first()[0]
        if _get_weight_columns(estimator)
        else size
    )
    fraction = min(_THRESHOLD_SAMPLE_SIZE / size, 1.0)
    sample_df = (apply_sampler or examples.transform)(
        partial(_sample_like_mllib, fraction=fraction, seed=estimator.getSeed())
    )
    thresholds = _compute_split_thresholds(
        estimator,
        sample_df,
        inputs,
        fraction * total_weight,
        min(estimator.getMaxBins(), size),
    )
    fields = binned.allocate_bit_fields(thresholds)
    cached_rdds = [
        _build_binned_blocks(estimator, examples, size, inputs, thresholds, fields)
    ]
    tree_weights = [1.0] + [estimator.getStepSize()] * (estimator.getMaxIter() - 1)
    trees = []
    min_weight = estimator.getMinWeightFractionPerNode() * total_weight
    try:
        for tree_no, weight in enumerate(tree_weights):
            blocks = cached_rdds[-1].persist(StorageLevel.MEMORY_AND_DISK)
            if tree_no and tree_no % _TREES_PER_CHECKPOINT == 0:
                blocks.checkpoint()
            nodes, splits = _grow_tree(
                estimator, blocks, thresholds, fields, tree_no, min_weight
            )
            trees.append(nodes)
            if len(cached_rdds) > 1:
                cached_rdds.pop(0).unpersist()
            margin_updates = {
                node_id: weight * node.prediction for node_id, node in nodes.items()
            }
            cached_rdds.append(
                blocks.map(
                    partial(
                        binned.advanced,
                        fields=fields,
                        splits=splits,
                        steps=margin_updates,
                    )
                )
            )
    finally:
        for blocks in cached_rdds:
            blocks.unpersist()
    return to_mllib_model(
        examples.sparkSession, estimator, trees, tree_weights, len(inputs)
    )


def _get_weight_columns(estimator: Estimator) -> list[str]:
    return [estimator.getWeightCol()] if estimator.isSet("weightCol") else []


def _sample_like_mllib(rows: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Sample the same rows MLlib uses for thresholds. DataFrame and Python RDD sampling would select different rows."""
    if fraction == 1:
        return rows
    spark = rows.sparkSession
    seed = spark._jvm.org.apache.spark.util.random.XORShiftRandom(seed).nextInt()
    sampled_rdd = rows.select("*")._jdf.javaRDD().sample(False, fraction, seed)
    return DataFrame(
        spark._jsparkSession.createDataFrame(sampled_rdd, rows._jdf.schema()), spark
    )


def _compute_split_thresholds(
    estimator: Estimator,
    sample_df: DataFrame,
    inputs: Sequence[str],
    expected_weight: float,
    num_bins: int,
) -> list[np.ndarray]:
    """Compute each feature's candidate split thresholds from a bounded sample."""
    sample = sample_df.select(
        *inputs_as_doubles([*inputs, *_get_weight_columns(estimator)])
    ).toArrow()
    columns = [column.to_numpy() for column in sample.columns]
    weights = columns.pop() if _get_weight_columns(estimator) else np.ones(len(sample))
    return [
        _compute_quantile_thresholds(values, weights, expected_weight, num_bins)
        for values in columns
    ]


def _compute_quantile_thresholds(
    values: np.ndarray, weights: np.ndarray, expected_weight: float, num_bins: int
) -> np.ndarray:
    """Return midpoints that split the values into bins of similar weight. Remaining weight goes to the value zero."""
    nonzero = values != 0
    distinct, inverse = np.unique(values[nonzero], return_inverse=True)
    value_weights = np.bincount(inverse, weights[nonzero])
    if (zero_weight := expected_weight - value_weights.sum()) > np.finfo(
        float
    ).eps * len(inverse) * 100:
        zero_index = np.searchsorted(distinct, 0.0)
        distinct = np.insert(distinct, zero_index, 0.0)
        value_weights = np.insert(value_weights, zero_index, zero_weight)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    if len(midpoints) < num_bins:
        return midpoints
    thresholds = []
    cumulative_weights = np.cumsum(value_weights).tolist()
    target_weight = stride = expected_weight / num_bins
    for midpoint, current_weight, next_weight in zip(
        midpoints, cumulative_weights, cumulative_weights[1:]
    ):
        if abs(current_weight - target_weight) < abs(next_weight - target_weight):
            thresholds.append(midpoint)
            target_weight += stride
    return np.array(thresholds)


def _build_binned_blocks(
    estimator: Estimator,
    examples: DataFrame,
    size: int,
    inputs: Sequence[str],
    thresholds: Sequence[np.ndarray],
    fields: Sequence[BitField],
) -> RDD:
    """Encode the examples as an RDD of binned blocks, using few partitions because each task takes under a second."""
    target = F.col(estimator.getLabelCol())
    subsampling_rate = estimator.getSubsamplingRate()
    extra_columns = {
        "target": (
            (2 * target - 1).cast("byte")
            if isinstance(estimator, GBTClassifier)
            else target
        )
    }
    if _get_weight_columns(estimator):
        extra_columns["weight"] = F.col(estimator.getWeightCol())
    if subsampling_rate < 1:
        # Partitioning and row order are deterministic, so a retried task samples the same rows.
        extra_columns["draws"] = F.array(
            *(
                F.rand(estimator.getSeed() + n + 1) < subsampling_rate
                for n in range(estimator.getMaxIter())
            )
        )
    extra_names = list(extra_columns)
    block_rows = _BLOCK_ROWS

    def encode_batch(batch: pa.RecordBatch) -> Block:
        feature_values = np.ascontiguousarray(
            batch["inputs"].flatten().to_numpy().reshape(batch.num_rows, -1).T
        )
        chunk = {
            "codes": binned.encode(feature_values, thresholds, fields),
            "margin": np.zeros(batch.num_rows),
        }
        for name, column in zip(extra_names, batch.columns[1:]):
            if name == "draws":
                sample_masks = (
                    column.flatten()
                    .to_numpy(zero_copy_only=False)
                    .reshape(batch.num_rows, -1)
                )
                chunk[name] = np.ascontiguousarray(np.packbits(sample_masks, axis=1).T)
            else:
                chunk[name] = column.to_numpy().copy()
        return chunk

    def serialise_block(chunks: Sequence[Block]) -> pa.RecordBatch:
        block = {
            name: np.concatenate([chunk[name] for chunk in chunks], axis=-1)
            for name in chunks[0]
        }
        return pa.record_batch({"block": [pickle.dumps(block)]})

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks, buffered_rows = [], 0
        for batch in filter(len, batches):
            chunks.append(encode_batch(batch))
            if (buffered_rows := buffered_rows + batch.num_rows) >= block_rows:
                yield serialise_block(chunks)
                chunks, buffered_rows = [], 0
        if chunks:
            yield serialise_block(chunks)

    num_cores = examples.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(
        math.ceil(size / _SMALL_TASK),
        num_cores * math.ceil(size / _LARGE_TASK_SIZE / num_cores),
    )
    training_df = examples.select(
        inputs_as_array(inputs).alias("inputs"),
        *(extra_columns[name].alias(name) for name in extra_names),
    )
    # Each level waits for its slowest task, so repartition the blocks evenly to avoid skew from the file layout.
    return (
        training_df.mapInArrow(encode_partition, "block binary")
        .repartition(num_partitions)
        .rdd.map(lambda row: pickle.loads(row.block))
    )


def _grow_tree(
    estimator: Estimator,
    blocks: RDD,
    thresholds: Sequence[np.ndarray],
    fields: Sequence[BitField],
    tree_no: int,
    min_weight: float,
) -> tuple[dict[int, Node], Splits]:
    """Grow one tree level by level and return its nodes and splits."""
    splits = {}
    log_loss = isinstance(estimator, GBTClassifier)
    reduce_depth = max(
        1, math.ceil(math.log(blocks.getNumPartitions(), _TASKS_PER_MERGE))
    )

    def aggregate_histograms(node_ids: list[int]) -> dict[int, np.ndarray]:
        compute_histograms = partial(
            binned.histograms,
            fields=fields,
            splits=splits,
            tree_no=tree_no,
            log_loss=log_loss,
        )
        return dict(
            zip(
                node_ids,
                blocks.map(partial(compute_histograms, nodes=node_ids)).treeReduce(
                    operator.add, reduce_depth
                ),
            )
        )

    level_histograms = aggregate_histograms([1])
    nodes = {1: _node_from_sums(level_histograms[1][:, 0].sum(axis=1))}
    for depth in range(1, estimator.getMaxDepth() + 1):
        smaller_children = []
        for node_id, sums in level_histograms.items():
            if best_split := _find_best_split(
                sums, min_weight, estimator.getMinInfoGain()
            ):
                feature_index, split_bin, gain = best_split
                splits[node_id], children = (feature_index, split_bin), (
                    2 * node_id,
                    2 * node_id + 1,
                )
                nodes[node_id] = nodes[node_id]._replace(
                    split=(feature_index, float(thresholds[feature_index][split_bin])),
                    gain=gain,
                )
                for child, bin_sums in zip(
                    children, np.split(sums[:, feature_index], [split_bin + 1], axis=1)
                ):
                    nodes[child] = _node_from_sums(bin_sums.sum(axis=1))
                if any(nodes[child].weight >= 2 * min_weight for child in children):
                    smaller_children.append(
                        min(children, key=lambda child: nodes[child].rows)
                    )
        if depth == estimator.getMaxDepth() or not smaller_children:
            break
        child_histograms = aggregate_histograms(smaller_children)
        level_histograms = child_histograms | {
            child ^ 1: level_histograms[child // 2] - sums
            for child, sums in child_histograms.items()
        }
    return nodes, splits


def _node_from_sums(sums: np.ndarray) -> Node:
    row_count, weight, residual = sums.tolist()
    return Node(residual / weight if weight else 0.0, int(row_count), weight)


def _find_best_split(
    sums: np.ndarray, min_weight: float, min_gain: float
) -> tuple[int, int, float] | None:
    """Return (feature index, last left bin, gain) for the valid split that most reduces residual variance, if any."""
    # Zero out the rounding error that histogram subtraction leaves in empty bins.
    sums = sums * (sums[ROWS] > 0)
    left = sums.cumsum(axis=2)[..., :-1]
    right = sums[..., ::-1].cumsum(axis=2)[..., -2::-1]
    with np.errstate(divide="ignore", invalid="ignore"):
        left_mean = left[RESIDUAL] / left[WEIGHT]
        mean_diff = left_mean - right[RESIDUAL] / right[WEIGHT]
        gains = (
            left[WEIGHT]
            * right[WEIGHT]
            * (mean_diff / (left[WEIGHT] + right[WEIGHT])) ** 2
        )
    meets_min_weight = np.minimum(left[WEIGHT], right[WEIGHT]) >= min_weight
    gains = np.where(
        meets_min_weight
        & (gains >= min_gain)
        & (abs(mean_diff) > _ROUNDING_TOLERANCE * abs(left_mean)),
        gains,
        0.0,
    )
    if not gains.any():
        return None
    feature_index, split_bin = np.argwhere(
        gains >= gains.max() * (1 - _ROUNDING_TOLERANCE)
    )[0].tolist()
    return feature_index, split_bin, float(gains[feature_index, split_bin])
