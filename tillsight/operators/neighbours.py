"""Approximate nearest neighbour search with bounded work per query, regardless of index size.

A k-d tree partitions the space into cells of a few thousand points each. A query first searches its
own cell, which gives an upper bound on the search radius. It then probes the nearest few cells
within that radius (Beis and Lowe, 1997). When a few features dominate the distance, this covers
every such cell and the result is exact; when many contribute equally, a neighbour is sometimes missed
and the next nearest is returned instead. Neighbours are ordered by Euclidean distance, then by
customer and product id.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from tillsight.defaults import PAIR_KEY, SEED
from tillsight.operators import cells
from tillsight.operators.scaling import inputs_as_array
from tillsight.session import checkpoint_dataframe, get_shuffle_partitions

# Serialise the NumPy helpers with each task, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(cells)

NEIGHBOUR_COLS = ["neighbour_customer_id", "neighbour_product_id"]

POINTS_PER_CELL = 2_048
MAX_CELL_PROBES = 16
QUERIES_PER_SHARD = 20_000

# At this limit, cell size grows instead of cell count. This caps the broadcast tree at about 64 MB.
_MAX_CELLS = 1_000_000
_SAMPLES_PER_CELL = 48
_GROWTH_PER_PASS = 512
_POINT_COLS = [*PAIR_KEY, "vector", "cell"]
_POINT_SCHEMA = "customer_id bigint, product_id bigint, vector array<double>, cell int"
_MATCH_SCHEMA = "customer_id bigint, product_id bigint, neighbour_customer_id bigint, neighbour_product_id bigint, distance double"


def to_points(pairs: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """Select each pair's key and feature ``vector``. Key columns never contribute to the distance."""
    return pairs.select(*PAIR_KEY, inputs_as_array(feature_cols).alias("vector"))


@dataclass(frozen=True)
class NeighbourIndex:
    """Spatial index of points partitioned into cells, for finding the ``count`` nearest neighbours.

    ``packed`` has one row per cell, so a search shuffles a few compressed blobs instead of a row per point.
    """

    packed: DataFrame
    tree: Broadcast
    count: int

    @classmethod
    def build(
        cls, points: DataFrame, count: int, cell_points: int = POINTS_PER_CELL
    ) -> "NeighbourIndex":
        """Build an index from the output of ``to_points``."""
        # Among duplicate vectors, only the first count + 1 by id can be returned as neighbours. Spark applies
        # this limit before the shuffle, so heavily duplicated vectors cannot skew a task or a cell.
        duplicate_rank = F.row_number().over(
            Window.partitionBy(F.xxhash64("vector"), "vector").orderBy(*PAIR_KEY)
        )
        capped_points = points.withColumn("copy_no", duplicate_rank).filter(
            F.col("copy_no") <= count + 1
        )
        candidates = checkpoint_dataframe(capped_points.drop("copy_no"))
        tree = _build_spatial_index(candidates, cell_points, least=count + 1)
        return cls(
            checkpoint_dataframe(_serialise_cells(_with_cell(candidates, tree))),
            tree,
            count,
        )

    @property
    def placed(self) -> DataFrame:
        """All indexed points with their assigned ``cell``."""

        def deserialise_cell(packed_cell: pa.Table) -> pa.Table:
            points = cells.deserialise_table(packed_cell["residents"][0])
            return points.append_column(
                "cell", pa.repeat(packed_cell["cell"][0], points.num_rows)
            )

        return self.packed.groupBy("cell").applyInArrow(deserialise_cell, _POINT_SCHEMA)

    def search(
        self,
        queries: DataFrame,
        shard_queries: int = QUERIES_PER_SHARD,
        most_cells: int = MAX_CELL_PROBES,
    ) -> DataFrame:
        """Return each query point's nearest neighbours, excluding itself, ranked by ``neighbour_no``."""
        tree, k = self.tree, self.count + 1

        def plan_probes(query_batch: pa.Table, candidates: pa.Table) -> pa.Table:
            if not query_batch.num_rows:
                return query_batch.select(_POINT_COLS)
            vectors = cells.to_matrix(query_batch["vector"])
            radii = np.full(len(vectors), np.inf)
            if candidates.num_rows >= k:
                radii = cells.find_k_nearest(
                    vectors, cells.to_matrix(candidates["vector"]), k
                )[1][:, -1]
            query_indices, cell_ids = cells.find_cells_within_radius(
                tree.value, vectors, radii, most_cells
            )
            return (
                query_batch.select([*PAIR_KEY, "vector"])
                .take(query_indices)
                .append_column("cell", pa.array(cell_ids, pa.int32()))
            )

        def find_neighbours(query_batch: pa.Table, candidates: pa.Table) -> pa.Table:
            indices = np.empty((0, 0), np.int64)
            distances = np.empty((0, 0))
            if query_batch.num_rows and candidates.num_rows:
                vectors = cells.to_matrix(query_batch["vector"])
                indices, distances = cells.find_k_nearest(
                    vectors, cells.to_matrix(candidates["vector"]), k
                )
            query_keys = query_batch.select(PAIR_KEY).take(
                np.repeat(np.arange(len(indices)), indices.shape[1])
            )
            neighbour_keys = candidates.select(PAIR_KEY).take(indices.ravel())
            return pa.table(
                [*query_keys.columns, *neighbour_keys.columns, distances.ravel()],
                [*PAIR_KEY, *NEIGHBOUR_COLS, "distance"],
            )

        probes = self._meet(
            _with_cell(queries, tree), plan_probes, _POINT_SCHEMA, shard_queries
        )
        distance_window = Window.partitionBy(*PAIR_KEY).orderBy(
            "distance", *NEIGHBOUR_COLS
        )
        return (
            self._meet(probes, find_neighbours, _MATCH_SCHEMA, shard_queries)
            .filter(F.struct(*PAIR_KEY) != F.struct(*NEIGHBOUR_COLS))
            .withColumn("neighbour_no", F.row_number().over(distance_window))
            .filter(F.col("neighbour_no") <= self.count)
            .select(*PAIR_KEY, "neighbour_no", *NEIGHBOUR_COLS, "distance")
        )

    def _meet(
        self,
        probes: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
        shard_queries: int,
    ) -> DataFrame:
        """Cogroup each probed cell's queries with its indexed points and apply ``func``.

        To limit skew, a hot cell's queries are split into shards, with its points replicated to each shard.
        """
        probes = checkpoint_dataframe(probes)
        # Safe to broadcast: at most one row per cell.
        shard_counts = F.broadcast(
            probes.groupBy("cell").agg(
                F.ceil(F.count("*") / shard_queries).alias("shards")
            )
        )

        def group_by_shard(df: DataFrame, shard: Column) -> GroupedData:
            df = (
                df.join(shard_counts, "cell")
                .select(*df.columns, shard)
                .toDF(*df.columns, "shard")
            )
            # Rows are small but expensive to process, so partitions must not be coalesced.
            return df.repartition(
                get_shuffle_partitions(df.sparkSession), "cell", "shard"
            ).groupBy("cell", "shard")

        def process_shard(query_batch: pa.Table, packed_cell: pa.Table) -> pa.Table:
            return func(
                query_batch,
                (
                    cells.deserialise_table(packed_cell["residents"][0])
                    if packed_cell.num_rows
                    else query_batch.slice(0, 0)
                ),
            )

        query_groups = group_by_shard(probes, F.pmod(F.xxhash64(*PAIR_KEY), "shards"))
        cell_groups = group_by_shard(
            self.packed, F.explode(F.sequence(F.lit(0), F.col("shards") - 1))
        )
        return query_groups.cogroup(cell_groups).applyInArrow(process_shard, schema)


def _with_cell(points: DataFrame, tree: Broadcast) -> DataFrame:
    def append_cell_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(
                "cell",
                pa.array(
                    cells.assign_cells(tree.value, cells.to_matrix(batch["vector"]))
                ),
            )

    return points.mapInArrow(append_cell_ids, _POINT_SCHEMA)


def _serialise_cells(assigned_points: DataFrame) -> DataFrame:
    """Serialise each cell's points into ``residents``, sorted by id for deterministic tie-breaking."""

    def serialise_cell(points: pa.Table) -> pa.Table:
        sorted_points = points.drop_columns("cell").sort_by(
            [(name, "ascending") for name in PAIR_KEY]
        )
        return pa.table(
            {
                "cell": points["cell"][:1],
                "residents": [cells.serialise_table(sorted_points)],
            }
        )

    return assigned_points.groupBy("cell").applyInArrow(
        serialise_cell, "cell int, residents binary"
    )


def _build_spatial_index(points: DataFrame, cell_points: int, least: int) -> Broadcast:
    """Build and broadcast the k-d tree in passes with increasing sample fractions.

    Each pass splits every cell independently on the executors, using a bounded sample of its points.
    Only the resulting subtrees are collected to the driver.
    """
    sc = points.sparkSession.sparkContext
    point_count = points.count()
    max_leaf_size = max(_SAMPLES_PER_CELL, 4 * least)
    fractions = [min(1.0, max_leaf_size / max(cell_points, point_count / _MAX_CELLS))]
    while fractions[0] * point_count > max_leaf_size * _GROWTH_PER_PASS:
        fractions.insert(0, fractions[0] / _GROWTH_PER_PASS)

    def build_subtree(sample: pa.Table) -> pa.Table:
        subtree = cells.build_kd_tree(
            cells.to_matrix(sample["vector"]), max_leaf_size, least
        )
        return pa.table({"cell": sample["cell"][:1], "nodes": [subtree.tobytes()]})

    tree = sc.broadcast(np.array([cells.LEAF_NODE], cells.NODE_DTYPE))
    for fraction in fractions if point_count > cell_points else []:
        subtrees_df = (
            _with_cell(points.sample(fraction, SEED), tree)
            .groupBy("cell")
            .applyInArrow(build_subtree, "cell int, nodes binary")
        )
        subtrees = {
            row.cell: np.frombuffer(row.nodes, cells.NODE_DTYPE)
            for row in subtrees_df.collect()
        }
        tree = sc.broadcast(cells.attach_subtrees(tree.value, subtrees))
    return tree
