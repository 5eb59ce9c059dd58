"""Detect benchmark passages in training documents with spaced-seed hashing (Ma, Tromp and Li, 2002).

A seed is the hash of the words that a fixed mask selects from a window, so substituting a word at an
ignored position does not change it. Document seeds are joined with benchmark item seeds, and each hit
is verified by aligning the item with the document and counting matching words.

A size-bounded Bloom filter removes nearly all corpus seeds before the join. It is only an optimization:
an oversized benchmark raises the false positive rate but does not change the result.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm import arrays
from tillsight.llm.cluster import map_batches, scratch_tables, stored
from tillsight.llm.corpus import MAX_BROADCAST_IDS, sanitized_text
from tillsight.llm.words import HashedWords, tokenize_words
from tillsight.operators.frames import broadcast_if_small, skew_aware_join

WINDOW_WORDS = 18
MATCHING_WORDS = 13
MIN_ITEM_WORDS = 8

# Each mask selects six words (0 = ignored). For any overlap, at least one mask avoids all substituted words.
SEED_MASKS = (
    "111111",
    "11010111",
    "11101011",
    "101011011",
    "101100111",
    "111001101",
    "11001010011",
    "101010000111",
    "1100100010011",
)

_MAX_MASK_LENGTH = max(map(len, SEED_MASKS))
_FILTER_PROBES = 4
_FILTER_CELLS_PER_SEED = 256
_MOST_FILTER_CELLS = 1 << 26


def min_matching_words(item_word_count: int) -> int:
    """Return the matches required per window: 80% of the item, clamped to [``MIN_ITEM_WORDS``, ``MATCHING_WORDS``]."""
    return min(MATCHING_WORDS, max(MIN_ITEM_WORDS, -(-4 * item_word_count // 5)))


def find_overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Return one row per overlap between a document and a benchmark item (``item_id, text``).

    Case and punctuation are ignored. An overlap is a window of ``WINDOW_WORDS`` in which at least
    ``min_matching_words`` match the item; the rest may be substituted. Output columns: ``doc_id``, ``row_key``
    (a hash of id and text), ``item_id``, the document offsets ``first_word`` and ``end_word``, and the number
    of ``matched_words`` in that range.

    Null texts and items with fewer than ``MIN_ITEM_WORDS`` words never match. Items with identical words are
    deduplicated to the smallest id, and duplicate document rows count once. Null ids are preserved. Other
    columns are ignored.
    """
    with scratch_tables(docs.sparkSession) as store:
        items = map_batches(
            benchmark.select("item_id", sanitized_text()),
            _item_words,
            "item_id long, item_words binary",
        )
        items = items.groupBy("item_words").agg(F.min("item_id").alias("item_id"))
        items = store(items.withColumn("item", F.xxhash64("item_words")))
        item_seeds = store(
            map_batches(items, _item_seeds, "seed long, item long, item_place int")
        )
        seed_filter = docs.sparkSession.sparkContext.broadcast(
            _build_bloom_filter(item_seeds)
        )

        schema = "doc_id long, row_key long, words binary, hits array<struct<seed: long, place: long>>"
        texts = _with_row_key(docs).select("doc_id", "row_key", sanitized_text())
        candidates = store(map_batches(texts, _hits, schema, seed_filter))
        alignments = (
            skew_aware_join(
                candidates.select("row_key", F.inline("hits")),
                item_seeds,
                "seed",
                "inner",
            )
            .groupBy("row_key", "item")
            .agg(F.collect_set(F.col("place") - F.col("item_place")).alias("shifts"))
        )
        pairs = skew_aware_join(alignments, items, "item", "inner").join(
            candidates.drop("hits"), "row_key"
        )
        schema = "doc_id long, row_key long, item_id long, first_word long, end_word long, matched_words long"
        return stored(map_batches(pairs, _verified, schema).distinct())


def flag_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Add a ``contaminated`` flag to each row, plus the ``item_id`` and ``matched_words`` of its longest overlap.

    Clean rows get false, null and 0, respectively. Existing columns with these names are overwritten.
    """
    longest = F.max(F.struct("matched_words", "item_id")).alias("longest")
    overlaps = find_overlaps(docs, benchmark).groupBy("row_key").agg(longest)
    return skew_aware_join(
        _with_row_key(docs.drop("contaminated", "item_id", "matched_words")),
        overlaps,
        "row_key",
    ).select(
        "row.*",
        F.col("longest").isNotNull().alias("contaminated"),
        "longest.item_id",
        F.coalesce("longest.matched_words", F.lit(0)).alias("matched_words"),
    )


def without_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop rows that overlap a benchmark item, leaving the rest unchanged."""
    contaminated = broadcast_if_small(
        find_overlaps(docs, benchmark).select("row_key"), MAX_BROADCAST_IDS
    )
    return (
        _with_row_key(docs).join(contaminated, "row_key", "left_anti").select("row.*")
    )


def _with_row_key(docs: DataFrame) -> DataFrame:
    return docs.select(
        "doc_id",
        "text",
        F.xxhash64("doc_id", "text").alias("row_key"),
        F.struct("*").alias("row"),
    )


def _compute_spaced_seeds(
    words: HashedWords,
) -> tuple[Iterator[np.ndarray], np.ndarray]:
    """Return each mask's seeds at every position of the padded word array, and each text's offset in that array."""
    padded, offsets = words.spaced(_MAX_MASK_LENGTH)
    n_positions = len(padded) - _MAX_MASK_LENGTH
    factors = arrays.mix64(
        np.arange(1, _MAX_MASK_LENGTH + 1, dtype=np.uint64)
    ) | np.uint64(1)
    terms = [
        padded[shift : shift + n_positions] * factors[shift]
        for shift in range(_MAX_MASK_LENGTH)
    ]

    def apply_mask(mask: str) -> np.ndarray:
        seeds = terms[0].copy()
        for term, bit in zip(terms[1:], mask[1:]):
            if bit == "1":
                seeds += term
        return seeds

    return map(apply_mask, SEED_MASKS), offsets


def _bloom_bit_indices(seeds: np.ndarray, probe: int, cell_count: int) -> np.ndarray:
    hashes = arrays.mix64(seeds + np.uint64(probe)) if probe else seeds
    return (hashes >> np.uint64(65 - cell_count.bit_length())).view(np.int64)


def _build_bloom_filter(item_seeds: DataFrame) -> np.ndarray:
    """Build a bit-packed Bloom filter. Bits are merged in Spark, so the driver collects at most the filter itself."""
    cell_count = min(
        _MOST_FILTER_CELLS,
        64 << (item_seeds.count() * _FILTER_CELLS_PER_SEED // 64).bit_length(),
    )
    bitmasks = map_batches(
        item_seeds.select("seed"), _filter_marks, "word long, bits long", cell_count
    )
    merged = bitmasks.groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
    bitset = np.zeros(cell_count // 64, "<i8")
    bitset[merged["word"].to_numpy()] = merged["bits"].to_numpy()
    return bitset.view(np.uint8)


def _filter_marks(batches: Iterator[pa.RecordBatch], cell_count: int) -> Iterator[list]:
    for batch in batches:
        for probe in range(_FILTER_PROBES):
            bit_indices = _bloom_bit_indices(
                batch["seed"].to_numpy().view(np.uint64), probe, cell_count
            )
            yield [bit_indices >> 6, 1 << (bit_indices & 63)]


def _item_words(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    for batch in arrays.split_batches(batches):
        words = tokenize_words(batch["text"])
        columns = batch["item_id"], arrays.pack_column(words.hashes, words.offsets)
        yield [column.filter(words.counts >= MIN_ITEM_WORDS) for column in columns]


def _item_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    for batch in arrays.split_batches(batches, "item_words"):
        words = HashedWords(*arrays.unpack_column(batch["item_words"], np.uint64))
        seeds_by_mask, offsets = _compute_spaced_seeds(words)
        for mask, seeds in zip(SEED_MASKS, seeds_by_mask):
            n_windows = np.maximum(words.counts - len(mask) + 1, 0)
            valid_seeds = seeds[arrays.concat_ranges(offsets[:-1], n_windows)]
            yield [
                valid_seeds.view(np.int64),
                np.repeat(batch["item"].to_numpy(), n_windows),
                arrays.concat_ranges(0, n_windows),
            ]


def _hits(batches: Iterator[pa.RecordBatch], seed_filter: Broadcast) -> Iterator[list]:
    """Yield documents with at least one Bloom filter hit, along with their word hashes and matching seeds."""
    bitset = seed_filter.value
    # Prefilter with one flag per eight filter bytes: it fits in the CPU cache and rejects most seeds.
    occupied = bitset.view(np.uint64) != 0
    for batch in arrays.split_batches(batches, block_bytes=1 << 18):
        words = tokenize_words(batch["text"])
        seeds_by_mask, offsets = _compute_spaced_seeds(words)
        hits_by_mask = []
        for seeds in seeds_by_mask:
            positions = np.flatnonzero(
                occupied.take(_bloom_bit_indices(seeds, 0, 8 * len(bitset)) >> 6)
            )
            for probe in range(_FILTER_PROBES):
                bit_indices = _bloom_bit_indices(
                    seeds[positions], probe, 8 * len(bitset)
                )
                positions = positions[
                    bitset[bit_indices >> 3] >> (bit_indices & 7) & 1 == 1
                ]
            hits_by_mask.append(
                np.column_stack([positions, seeds[positions].view(np.int64)])
            )
        hits = np.concatenate(hits_by_mask)
        positions, seeds = hits[np.argsort(hits[:, 0])].T
        row_indices = np.searchsorted(offsets, positions, "right") - 1
        matched_rows, counts = np.unique(row_indices, return_counts=True)
        hits = pa.StructArray.from_arrays(
            [seeds, positions - offsets[row_indices]], ["seed", "place"]
        )
        yield [
            batch["doc_id"].take(matched_rows),
            batch["row_key"].take(matched_rows),
            arrays.pack_column(words.hashes, words.offsets).take(matched_rows),
            arrays.list_column(hits, arrays.lengths_to_offsets(counts)),
        ]


def _find_overlap_at_shift(
    words: np.ndarray, item: np.ndarray, shift: int
) -> tuple[int, int, int] | None:
    """Return the start, end and match count across qualifying windows with the item aligned at ``shift``, or None."""
    start = max(shift, 0)
    end = min(shift + len(item), len(words))
    match_positions = start + np.flatnonzero(
        words[start:end] == item[start - shift : max(start, end) - shift]
    )
    lookahead = min_matching_words(len(item)) - 1
    window_starts = np.flatnonzero(
        match_positions[lookahead:] - match_positions[:-lookahead] < WINDOW_WORDS
    )
    if not len(window_starts):
        return None
    first = int(window_starts[0])
    last = int(window_starts[-1]) + lookahead
    return int(match_positions[first]), int(match_positions[last]) + 1, last - first + 1


def _verified(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    for batch in arrays.split_batches(batches, "words"):
        overlaps = [
            (pair["doc_id"], pair["row_key"], pair["item_id"], *overlap)
            for pair in batch.to_pylist()
            for shift in pair["shifts"]
            if (
                overlap := _find_overlap_at_shift(
                    np.frombuffer(pair["words"], "u8"),
                    np.frombuffer(pair["item_words"], "u8"),
                    shift,
                )
            )
        ]
        if overlaps:
            yield list(map(list, zip(*overlaps)))
