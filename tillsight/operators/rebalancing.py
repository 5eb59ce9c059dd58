"""Class rebalancing for binary training sets.

A resampler is any function from labelled pairs to labelled pairs. The resamplers here pass extra
columns through and expect one row per pair. Only training rows should ever be resampled.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.defaults import LABEL, PAIR_KEY, SEED
from tillsight.functions.randomness import random_below, random_fraction
from tillsight.operators.frames import broadcast_if_small
from tillsight.operators.neighbours import NEIGHBOUR_COLS, NeighbourIndex, to_points
from tillsight.operators.sampling import exact_sample_predicate, generate_draw_numbers
from tillsight.operators.totals import with_row_number
from tillsight.session import checkpoint_dataframe, get_shuffle_partitions

SMOTE_NEIGHBOURS = 5

# Broadcasting this many pair keys takes about 100 MB and avoids shuffling all features. Larger sets use a shuffle join.
_MAX_BROADCAST_PAIRS = 1_000_000


@dataclass(frozen=True)
class ClassBalance:
    """Counts of positive (purchased) and negative (not purchased) pairs."""

    positives: int
    negatives: int

    @classmethod
    def of(cls, pairs: DataFrame) -> "ClassBalance":
        return cls(*pairs.agg(F.count_if(LABEL), F.count_if(~F.col(LABEL))).first())

    @property
    def size(self) -> int:
        return self.positives + self.negatives

    @property
    def prior(self) -> float | None:
        """The fraction of pairs that are positive, or None if there are no pairs."""
        return self.positives / self.size if self.size else None

    @property
    def minority(self) -> bool:
        """The minority class label. Ties resolve to the positive class."""
        return self.positives <= self.negatives

    @property
    def minority_size(self) -> int:
        return min(self.positives, self.negatives)

    @property
    def shortfall(self) -> int:
        """The number of extra minority rows needed to balance the classes, or 0 if there is only one class."""
        return abs(self.positives - self.negatives) if self.minority_size else 0

    @property
    def is_minority(self) -> Column:
        return F.col(LABEL) == self.minority


def undersampling_predicate(
    pairs: DataFrame, seed: int = SEED, key: Sequence[str] = PAIR_KEY
) -> Column:
    """Return a predicate matching all minority pairs and an equally sized uniform sample of majority pairs."""
    balance = ClassBalance.of(pairs)
    if not balance.shortfall:
        return F.lit(True)
    return balance.is_minority | exact_sample_predicate(
        pairs.filter(~balance.is_minority), balance.minority_size, seed, key
    )


def undersample(
    pairs: DataFrame, seed: int = SEED, key: Sequence[str] = PAIR_KEY
) -> DataFrame:
    """Randomly drop majority pairs until the classes are balanced. Uses a filter, so rows are not shuffled."""
    return pairs.filter(undersampling_predicate(pairs, seed, key))


def sample_minority_copies(pairs: DataFrame, seed: int = SEED) -> DataFrame:
    """Sample the extra minority rows needed to balance the classes, uniformly and with replacement."""
    balance = ClassBalance.of(pairs)
    parents = _with_parent_number(pairs.filter(balance.is_minority))
    return (
        _sample_parents(pairs, balance, balance.shortfall, seed)
        .join(parents, "parent_no")
        .select(*pairs.columns)
    )


def oversample(pairs: DataFrame, seed: int = SEED) -> DataFrame:
    """Randomly duplicate minority pairs until the classes are balanced."""
    return pairs.unionByName(sample_minority_copies(pairs, seed))


def generate_smote_samples(
    pairs: DataFrame,
    inputs: Sequence[str],
    seed: int = SEED,
    num_neighbours: int = SMOTE_NEIGHBOURS,
) -> DataFrame:
    """Generate the extra minority rows needed to balance the classes with SMOTE (Chawla et al., 2002).

    Each row is interpolated by a random fraction ``gap`` from a random minority pair, whose ids it keeps,
    towards one of that pair's nearest minority neighbours. Returns no rows for fewer than two minority pairs.
    """
    balance = ClassBalance.of(pairs)
    num_candidates = min(num_neighbours, balance.minority_size - 1)
    points = checkpoint_dataframe(to_points(pairs.filter(balance.is_minority), inputs))
    neighbour_edges = (
        NeighbourIndex.build(points, num_neighbours)
        .search(points)
        .join(_with_parent_number(points), PAIR_KEY)
        .join(points.toDF(*NEIGHBOUR_COLS, "target"), NEIGHBOUR_COLS)
        # Each edge fans out to many rows, so these small partitions must not be coalesced.
        .repartition(
            get_shuffle_partitions(pairs.sparkSession), "parent_no", "neighbour_no"
        )
    )
    neighbour_no = (
        random_below(max(num_candidates, 1), seed, "neighbour", "draw_no") + 1
    ).cast("int")
    samples = _sample_parents(
        pairs, balance, balance.shortfall if num_candidates > 0 else 0, seed
    )
    samples = samples.withColumn("neighbour_no", neighbour_no).join(
        neighbour_edges, ["parent_no", "neighbour_no"]
    )
    # Random fractions do not compress, so generate them after the shuffle.
    return samples.withColumn(
        "gap", random_fraction(seed, "gap", "draw_no")
    ).selectExpr(
        "draw_no AS synthetic_no",
        *PAIR_KEY,
        *NEIGHBOUR_COLS,
        "gap",
        f"{balance.minority} AS {LABEL}",
        *(
            f"vector[{i}] + gap * (target[{i}] - vector[{i}]) AS `{name}`"
            for i, name in enumerate(inputs)
        ),
    )


def append_synthetic_samples(
    pairs: DataFrame, synthetic_df: DataFrame, inputs: Sequence[str]
) -> DataFrame:
    """Union real and synthetic rows, with inputs as doubles. ``synthetic_no`` is null for real rows."""
    real_df = pairs.selectExpr(
        *PAIR_KEY,
        LABEL,
        *(f"coalesce(double(`{name}`), 0D) AS `{name}`" for name in inputs),
    )
    return real_df.unionByName(synthetic_df, allowMissingColumns=True)


def smote(pairs: DataFrame, inputs: Sequence[str], seed: int = SEED) -> DataFrame:
    """Add synthetic minority rows until the classes are balanced. Keeps only ids, label and inputs."""
    return append_synthetic_samples(
        pairs, generate_smote_samples(pairs, inputs, seed), inputs
    ).select(*PAIR_KEY, LABEL, *inputs)


def find_tomek_links(pairs: DataFrame, inputs: Sequence[str]) -> DataFrame:
    """Find pairs of opposite classes that are mutual nearest neighbours (Tomek, 1976).

    The pair key identifies the majority member. Every link has a minority member, so only minority pairs
    and the majority pairs that are their nearest neighbours need to be queried: a few percent of the rows.
    """
    is_minority = ClassBalance.of(pairs).is_minority
    index = NeighbourIndex.build(to_points(pairs, inputs), 1)
    minority_key_cols = ["minority_customer_id", "minority_product_id"]
    nearest_df = index.search(to_points(pairs.filter(is_minority), inputs)).select(
        *NEIGHBOUR_COLS, *PAIR_KEY
    )
    nearest_df = checkpoint_dataframe(nearest_df.toDF(*PAIR_KEY, *NEIGHBOUR_COLS))
    candidates = pairs.filter(~is_minority).join(
        _select_pair_keys(nearest_df), PAIR_KEY, "left_semi"
    )
    links = index.search(to_points(candidates, inputs)).join(
        nearest_df, [*PAIR_KEY, *NEIGHBOUR_COLS], "left_semi"
    )
    return links.select(*PAIR_KEY, *NEIGHBOUR_COLS, "distance").toDF(
        *PAIR_KEY, *minority_key_cols, "distance"
    )


def drop_linked_majority(pairs: DataFrame, links: DataFrame) -> DataFrame:
    """Remove the majority member of every link. ``links`` is read twice, so it should be materialised."""
    return pairs.join(_select_pair_keys(links), PAIR_KEY, "left_anti").select(
        *pairs.columns
    )


def remove_tomek_links(pairs: DataFrame, inputs: Sequence[str]) -> DataFrame:
    """Clean the class boundary by dropping majority pairs that belong to a Tomek link."""
    return drop_linked_majority(
        pairs, checkpoint_dataframe(find_tomek_links(pairs, inputs))
    )


def _select_pair_keys(pairs: DataFrame) -> DataFrame:
    return broadcast_if_small(pairs.select(*PAIR_KEY), _MAX_BROADCAST_PAIRS)


def _with_parent_number(minority_df: DataFrame) -> DataFrame:
    return with_row_number(
        minority_df, [], [F.col(name) for name in PAIR_KEY], "parent_no"
    )


def _sample_parents(
    pairs: DataFrame, balance: ClassBalance, num_samples: int, seed: int
) -> DataFrame:
    parent_no = (
        random_below(max(balance.minority_size, 1), seed, "parent", "draw_no") + 1
    )
    return generate_draw_numbers(pairs, num_samples, "draw_no").withColumn(
        "parent_no", parent_no
    )
