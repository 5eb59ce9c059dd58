"""Compare nearest-neighbour search, SMOTE and Tomek links against a brute-force reference."""

from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.support import assert_same_rows, index_by_key
from tillsight.defaults import PAIR_KEY
from tillsight.models.datasets import select_split
from tillsight.operators import cells
from tillsight.operators.features import INITIAL
from tillsight.operators.frames import create_small_df
from tillsight.operators.neighbours import NEIGHBOUR_COLS, NeighbourIndex, to_points
from tillsight.operators.rebalancing import (
    ClassBalance,
    find_tomek_links,
    generate_smote_samples,
)
from tillsight.plans import features, sampling
from tillsight.sources.store import Workspace


def brute_force_neighbours(vectors: dict, k: int, query_keys=None) -> dict:
    """Return each key's ``k`` nearest neighbours with distances, excluding itself and breaking ties by key."""
    keys = sorted(vectors)
    matrix = np.array([vectors[key] for key in keys])
    nearest = {}
    for key in query_keys or keys:
        distances = np.sqrt(((matrix - vectors[key]) ** 2).sum(axis=1))
        nearest_indices = np.argsort(distances, kind="stable")[: k + 1]
        nearest[key] = [
            (keys[i], distances[i]) for i in nearest_indices if keys[i] != key
        ][:k]
    return nearest


def collect_neighbours(neighbours_df) -> dict:
    nearest = {}
    for row in sorted(neighbours_df.collect()):
        nearest.setdefault(row[:2], []).append(
            ((row.neighbour_customer_id, row.neighbour_product_id), row.distance)
        )
    return nearest


def make_vector_df(spark, matrix):
    vectors = {
        (i % 17, i): vector.tolist()
        for i, vector in enumerate(np.asarray(matrix, float))
    }
    rows = [(*key, vector) for key, vector in vectors.items()]
    return vectors, create_small_df(
        spark, rows, "customer_id bigint, product_id bigint, vector array<double>"
    )


def make_labelled_points(spark, *points):
    rows = [(i, i, purchased, x) for i, (x, purchased) in enumerate(points)]
    return create_small_df(
        spark,
        rows,
        "customer_id bigint, product_id bigint, purchased boolean, x double",
    )


RNG = np.random.default_rng(5)
POINT_CLOUDS = {
    "uneven scales": RNG.normal(size=(1500, 6)) * [1e6, 100, 10, 1, 1, 0] + 1e9,
    "lattice with ties": RNG.integers(0, 6, size=(1500, 4)),
    "a third are copies": np.vstack([np.ones((500, 3)), RNG.normal(size=(1000, 3))]),
    "all equal": np.zeros((200, 2)),
    "fewer than wanted": [[0], [1], [3]],
}


@pytest.mark.parametrize("cloud", POINT_CLOUDS)
def test_search_is_exact_across_cells_and_shards(spark, cloud):
    vectors, points_df = make_vector_df(spark, POINT_CLOUDS[cloud])
    index = NeighbourIndex.build(points_df, 5, cell_points=60)
    assert (
        max(row["count"] for row in index.placed.groupBy("cell").count().collect())
        < 150
    )
    assert collect_neighbours(
        index.search(points_df, shard_queries=100, most_cells=64)
    ) == brute_force_neighbours(vectors, 5)


def test_space_is_partitioned_in_multiple_passes_for_large_samples(spark):
    vectors, points_df = make_vector_df(
        spark, np.random.default_rng(6).exponential(size=(40_000, 3))
    )
    index = NeighbourIndex.build(points_df, 2, cell_points=50)
    assert (
        max(row["count"] for row in index.placed.groupBy("cell").count().collect())
        < 100
    )
    query_keys = [key for key in vectors if key[1] < 150]
    assert collect_neighbours(
        index.search(points_df.filter("product_id < 150"))
    ) == brute_force_neighbours(vectors, 2, query_keys)


def test_index_packs_all_points_into_one_row_per_cell(spark):
    _, points_df = make_vector_df(
        spark, np.random.default_rng(8).normal(size=(1_000, 3))
    )
    index = NeighbourIndex.build(points_df, 1, cell_points=100)
    assert_same_rows(
        index.packed.select("cell"), index.placed.select("cell").distinct()
    )
    assert sorted(index.placed.drop("cell").collect()) == sorted(points_df.collect())


def test_query_probes_limited_number_of_cells_nearest_first():
    points = np.random.default_rng(7).normal(size=(20_000, 12))
    tree = cells.build_kd_tree(points, 40, 2)
    queries = points[:50]
    infinite_radii = np.full(50, np.inf)
    all_query_ids, all_cell_ids = cells.find_cells_within_radius(
        tree, queries, infinite_radii, len(tree)
    )
    query_ids, cell_ids = cells.find_cells_within_radius(
        tree, queries, infinite_radii, 16
    )
    assert np.bincount(all_query_ids).min() > 400 and set(np.bincount(query_ids)) == {
        16
    }
    assert np.array_equal(
        cell_ids.reshape(50, -1), all_cell_ids.reshape(50, -1)[:, :16]
    )
    assert np.array_equal(cell_ids[::16], cells.assign_cells(tree, queries))


@pytest.mark.parametrize(
    "job", [features.build_initial_features, features.standardise_features]
)
def test_approximate_search_has_at_least_90_percent_recall(spark, medium_dir, job):
    points_df = to_points(select_split(job(spark, medium_dir), "train"), INITIAL.inputs)
    vectors = {
        pair: row.vector for pair, row in index_by_key(points_df, *PAIR_KEY).items()
    }
    approximate = collect_neighbours(
        NeighbourIndex.build(points_df, 5, cell_points=250).search(
            points_df.sample(0.02, 1)
        )
    )
    exact = brute_force_neighbours(vectors, 5, list(approximate))
    assert (
        np.mean(
            [
                distance <= exact[pair][-1][1]
                for pair in approximate
                for _, distance in approximate[pair]
            ]
        )
        >= 0.9
    )


@pytest.fixture(scope="module", params=["small_dir", "awkward_dir"])
def trained_on(spark, request):
    """Return the data directory, workspace, training vectors, purchased pairs and minority-class neighbours."""
    data_dir = request.getfixturevalue(request.param)
    workspace = Workspace(spark)
    neighbours_df = sampling.approx_minority_neighbours(spark, data_dir, workspace.path)
    train_df = select_split(workspace.table("features_initial").read(), "train")
    vectors = {
        pair: row.vector
        for pair, row in index_by_key(
            to_points(train_df, INITIAL.inputs), *PAIR_KEY
        ).items()
    }
    purchased_pairs = {row[:2] for row in train_df.filter("purchased").collect()}
    return data_dir, workspace, vectors, purchased_pairs, neighbours_df


def test_minority_neighbours(trained_on):
    _, _, vectors, purchased_pairs, neighbours_df = trained_on
    assert collect_neighbours(neighbours_df) == brute_force_neighbours(
        {pair: vectors[pair] for pair in purchased_pairs}, 5
    )


def test_smote_interpolates_between_nearest_minority_neighbours(spark, trained_on):
    data_dir, workspace, vectors, purchased_pairs, _ = trained_on
    synthetic_rows = index_by_key(
        sampling.smote_oversample(spark, data_dir, workspace.path), "synthetic_no"
    )
    majority_count = len(vectors) - len(purchased_pairs)
    assert sorted(synthetic_rows) == list(
        range(1, majority_count - len(purchased_pairs) + 1)
    )
    assert ClassBalance.of(workspace.table("smote_balanced").read()) == ClassBalance(
        majority_count, majority_count
    )

    nearest = brute_force_neighbours(
        {pair: vectors[pair] for pair in purchased_pairs}, 5
    )
    neighbour_ranks = set()
    for row in synthetic_rows.values():
        parent, neighbour = (
            tuple(row[name] for name in key_cols)
            for key_cols in (PAIR_KEY, NEIGHBOUR_COLS)
        )
        neighbour_ranks.add([pair for pair, _ in nearest[parent]].index(neighbour))
        start = np.array(vectors[parent])
        end = np.array(vectors[neighbour])
        assert row.purchased and 0 <= row.gap <= 1
        assert np.allclose(
            [row[name] for name in INITIAL.inputs], start + row.gap * (end - start)
        )
    assert neighbour_ranks == {0, 1, 2, 3, 4}


def test_tomek_links(spark, trained_on):
    data_dir, workspace, vectors, purchased_pairs, _ = trained_on
    nearest = {
        pair: neighbours[0]
        for pair, neighbours in brute_force_neighbours(vectors, 1).items()
    }
    expected = [
        (*pair, *neighbour, distance)
        for pair, (neighbour, distance) in nearest.items()
        if pair not in purchased_pairs
        and neighbour in purchased_pairs
        and nearest[neighbour][0] == pair
    ]
    assert expected
    assert (
        sorted(sampling.tomek_links(spark, data_dir, workspace.path).collect())
        == expected
    )
    assert set(index_by_key(workspace.table("tomek_cleaned").read(), *PAIR_KEY)) == set(
        vectors
    ) - {link[:2] for link in expected}


def test_tomek_links_are_keyed_by_majority_class_when_it_is_positive(spark):
    df = make_labelled_points(spark, (0, True), (1, False), (5, True), (9, True))
    assert find_tomek_links(df, ["x"]).collect() == [(0, 0, 1, 1, 1.0)]


@pytest.mark.parametrize("minority", [0, 1])
def test_smote_returns_no_rows_with_fewer_than_two_minority_pairs(spark, minority):
    df = make_labelled_points(spark, *((i, i < minority) for i in range(5)))
    assert generate_smote_samples(df, ["x"]).isEmpty()


def test_smote_is_deterministic_with_only_two_minority_pairs(spark):
    df = make_labelled_points(
        spark, (None, True), (10, True), *((i, False) for i in range(20, 30))
    )
    synthetic_df = generate_smote_samples(df, ["x"])
    assert [0 <= row.x <= 10 for row in synthetic_df.collect()] == [True] * 8
    assert_same_rows(generate_smote_samples(df.repartition(3), ["x"]), synthetic_df)


def test_smote_output_uses_zstd_without_dictionary_encoding(
    spark, awkward_dir, workspace
):
    sampling.smote_oversample(spark, awkward_dir, workspace.path)
    footers = map(
        pq.read_metadata, Path(workspace.folder("smote_balanced")).rglob("*.parquet")
    )
    column_chunks = [
        footer.row_group(0).column(i)
        for footer in footers
        if footer.num_rows
        for i in range(footer.num_columns)
    ]
    assert {
        (chunk.compression, chunk.has_dictionary_page) for chunk in column_chunks
    } == {("ZSTD", False)}
