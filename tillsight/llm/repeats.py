"""Exact substring deduplication using suffix sorting with bucket-pointer refinement.

Implements Schürmann and Stoye (2007), truncated at depth ``min_bytes``: a suffix that still shares
its bucket at that depth starts a duplicate substring. The distributed version has four steps.

1. Bucket each suffix by its *anchor*, the q-gram with the minimum hash (the minimizer) in its first
   ``min_bytes`` bytes. Suffixes that share that prefix have the same anchor. So do most adjacent suffixes,
   which are therefore grouped into one *stretch*, about 85 suffixes per row.
2. Count and deduplicate stretches, so heavily duplicated text costs no more downstream than one copy.
   Stretches are considered equal if their lengths and the 64-bit hashes of their anchors and bytes match.
   A bucket with one stretch is already sorted.
3. Fetch the bytes for the remaining buckets and refine them within tasks, using the bucket ids at later
   offsets. Buckets too large for one task are refined by shuffling on such ids instead.
4. Join only the unique suffixes back to their documents; all others are duplicates. This avoids any join
   against the occurrences of a frequent passage.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest

from tillsight.llm import arrays
from tillsight.llm.cluster import Store, map_batches, scratch_tables, stored
from tillsight.llm.corpus import Census
from tillsight.operators.frames import skew_aware_join
from tillsight.session import get_shuffle_partitions

_ANCHOR_BYTES = 32
_BLOCK_BYTES = 1 << 17
_RUN_SCHEMA = "key long, start int, suffixes int"


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 200,
    whole_characters: bool = False,
    max_task_stretches: int = 4096,
) -> DataFrame:
    """Remove every byte covered by a substring of length ``min_bytes`` that occurs more than once in ``docs``.

    Returns each row with ``text`` replaced by ``kept`` (the remaining bytes) and ``removed_spans`` (the
    maximal removed ranges as byte offsets ``start, end``); existing columns with those names are overwritten.
    Duplicates may overlap or occur within one document, but never cross document boundaries. With
    ``whole_characters``, spans shrink to character boundaries so that ``kept`` is valid UTF-8.
    ``max_task_stretches`` limits memory usage and does not affect the result.

    Each row is a separate document, even with a null or duplicate ``doc_id``, so duplicate rows count as
    duplicate text. Null text yields no spans and a null ``kept``. Empty input produces an empty result.
    """
    if min_bytes < _ANCHOR_BYTES:
        raise ValueError(f"min_bytes must be at least {_ANCHOR_BYTES}")
    keyed_df = docs.drop("kept", "removed_spans").select(
        Census.of(docs).row_key.alias("key"),
        "text",
        F.struct("*").dropFields("text").alias("rest"),
    )
    with scratch_tables(docs.sparkSession) as store:
        unique_runs_df = stored(
            _unique_suffixes(
                keyed_df.select("key", "text"), min_bytes, max_task_stretches, store
            )
        )
    added_fields = StructType.fromDDL(
        "kept binary, removed_spans array<struct<start: long, end: long>>"
    )
    schema = StructType([keyed_df.schema["rest"], *added_fields])
    deduplicated_df = map_batches(
        keyed_df.join(unique_runs_df, "key", "left"),
        _cut_texts,
        schema,
        min_bytes,
        whole_characters,
    )
    return deduplicated_df.select("rest.*", *added_fields.names)


def deduplicate_passages(docs: DataFrame, min_bytes: int = 200) -> DataFrame:
    """Remove duplicate passages from ``text`` and update ``n_chars`` if present.

    Documents whose entire text is removed are dropped. Documents without duplicates, including those
    with null or empty text, are returned unchanged.
    """
    deduplicated_df = remove_repeats(
        docs.select(
            "doc_id", "text", F.struct("*").withField("text", F.lit("")).alias("row")
        ),
        min_bytes,
        True,
    )
    text = F.col("kept").cast("string")
    is_unchanged = F.size("removed_spans") == 0
    row = F.col("row").withField("text", text)
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars",
            F.when(is_unchanged, F.col("row.n_chars")).otherwise(F.length(text)),
        )
    return (
        deduplicated_df.filter(is_unchanged | (F.length("kept") > 0))
        .select(row.alias("row"))
        .select("row.*")
    )


def _unique_suffixes(
    texts_df: DataFrame, depth: int, max_task_stretches: int, store: Store
) -> DataFrame:
    """Return, for each ``key``, the runs of suffixes whose first ``depth`` bytes are unique in the corpus."""
    stretches_df = (
        map_batches(
            texts_df,
            _anchored_stretches,
            f"anchor long, digest long, {_RUN_SCHEMA}",
            depth,
        )
        .groupBy("anchor", "digest", "suffixes")
        .agg(
            F.min("key").alias("key"),
            F.min_by("start", "key").alias("start"),
            (F.count("*") == 1).alias("single"),
        )
        .drop("digest")
    )
    stretches_df = store(stretches_df)
    unsorted_buckets_df = (
        stretches_df.groupBy("anchor")
        .agg(F.count("*").alias("members"), F.bool_or("single").alias("undecided"))
        .filter("members > 1 AND undecided")
        .select("anchor", (F.col("members") > max_task_stretches).alias("crowded"))
    )
    in_sorted_bucket = F.col("crowded").isNull()
    fetch_request = F.struct("anchor", "start", "suffixes", "single", "crowded")
    per_doc_df = store(
        skew_aware_join(stretches_df, unsorted_buckets_df, "anchor")
        .filter(F.col("single") | ~in_sorted_bucket)
        .repartition("key")
        .groupBy("key")
        .agg(
            F.collect_list(
                F.when(in_sorted_bucket, F.struct("start", "suffixes"))
            ).alias("runs"),
            F.collect_list(F.when(~in_sorted_bucket, fetch_request)).alias("requests"),
        )
    )
    content_df = store(
        texts_df.join(per_doc_df.filter(F.size("requests") > 0), "key")
        .select("key", F.col("text").cast("binary").alias("content"), "requests")
        .select("key", "content", F.inline("requests"))
        .withColumn(
            "content",
            F.col("content").substr(
                F.col("start") + 1, F.col("suffixes") + (depth - 1)
            ),
        )
    )
    refined_df = _refine_in_tasks(content_df.filter("NOT crowded"), depth).unionByName(
        _refine_by_shuffle(content_df.filter("crowded"), depth)
    )
    runs_df = refined_df.select(
        "key", F.array(F.struct("start", "suffixes")).alias("runs")
    )
    return (
        runs_df.unionByName(per_doc_df.select("key", "runs"))
        .groupBy("key")
        .agg(F.flatten(F.collect_list("runs")).alias("runs"))
    )


def _refine_in_tasks(stretches_df: DataFrame, depth: int) -> DataFrame:
    buckets_df = stretches_df.repartition(
        get_shuffle_partitions(stretches_df.sparkSession), "anchor"
    ).sortWithinPartitions("anchor")
    return map_batches(buckets_df, _lone_suffix_runs, _RUN_SCHEMA, depth)


def _refine_by_shuffle(stretches_df: DataFrame, depth: int) -> DataFrame:
    repartitioned_df = stretches_df.repartition(
        get_shuffle_partitions(stretches_df.sparkSession), "key", "start"
    )
    return (
        map_batches(
            repartitioned_df,
            _keyed_suffixes,
            "front long, back long, key long, start int, single boolean",
            depth,
        )
        .groupBy("front", "back")
        .agg(
            F.min("key").alias("key"),
            F.min("start").alias("start"),
            ((F.count("*") == 1) & F.bool_and("single")).alias("single"),
        )
        .filter("single")
        .select("key", "start", F.lit(1).alias("suffixes"))
    )


def _gram_buckets(data: np.ndarray) -> np.ndarray:
    """Return the q-gram hash at each position where a complete q-gram starts."""
    hashes_8 = arrays.mix64(arrays.sliding_uint64(data).copy())
    hashes_16 = hashes_8[:-8] * arrays.GOLDEN_RATIO_64 + hashes_8[8:]
    return (arrays.mix64(hashes_16[:-16]) + hashes_16[16:])[
        : len(data) - _ANCHOR_BYTES + 1
    ]


def _anchor_positions(gram_hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the position of the minimum q-gram hash in each sliding window, choosing the leftmost on ties."""
    window_min = gram_hashes & ~arrays.LOW_BYTE_MASKS[4] | np.arange(
        len(gram_hashes), dtype=np.uint64
    )
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        window_min = np.minimum(window_min[:-step], window_min[step:])
        current_size += step
    return window_min.astype(np.uint32)


def _anchored_stretches(
    batches: Iterator[pa.RecordBatch], depth: int
) -> Iterator[list]:
    for block in arrays.split_batches(batches, block_bytes=_BLOCK_BYTES):
        data, offsets = arrays.flatten_bytes(block["text"])
        for chunk_start in range(0, len(data) - depth + 1, _BLOCK_BYTES):
            chunk = data[chunk_start : chunk_start + _BLOCK_BYTES + depth - 1]
            text_offsets = offsets - chunk_start
            gram_hashes = _gram_buckets(chunk)
            anchors = _anchor_positions(gram_hashes, depth - _ANCHOR_BYTES + 1)
            is_run_start = arrays.run_start_mask(anchors)
            split_points = np.concatenate([text_offsets, text_offsets - depth + 1])
            is_run_start[
                split_points[(split_points >= 0) & (split_points < len(is_run_start))]
            ] = True
            starts = np.flatnonzero(is_run_start)
            counts = np.diff(starts, append=len(is_run_start))
            row_indices = np.searchsorted(text_offsets, starts, "right") - 1
            within_text = starts + depth <= text_offsets[row_indices + 1]
            starts, counts, row_indices = (
                starts[within_text],
                counts[within_text],
                row_indices[within_text],
            )
            content, ends = chunk.tobytes(), starts + counts + depth - 1
            digests = [
                xxh3_64_intdigest(content[start:end])
                for start, end in zip(starts.tolist(), ends.tolist())
            ]
            yield [
                gram_hashes[anchors[starts]].view(np.int64),
                np.array(digests, np.uint64).view(np.int64),
                block["key"].take(row_indices),
                starts - text_offsets[row_indices],
                counts,
            ]


def shared_prefixes(data: np.ndarray, offsets: np.ndarray, depth: int) -> np.ndarray:
    """Return a mask of the suffixes in ``data`` that share their first ``depth`` (8 or more) bytes with another.

    Suffixes are initially bucketed by their first eight bytes. Each pass sorts by a suffix's own bucket id
    and the ids at as many later offsets as fit in one sort key; the refined ids feed the next pass. Bucket 0
    marks a unique suffix, and any suffix whose lookahead points to bucket 0 is also unique.
    """
    suffix_lengths = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(data))
    sorted_depth = 8
    suffixes = np.flatnonzero(suffix_lengths >= sorted_depth)
    keys = arrays.sliding_uint64(data)[suffixes]
    while True:
        order = np.argsort(keys)
        is_run_start = arrays.run_start_mask(keys[order])
        is_duplicate = ~arrays.singleton_mask(is_run_start)
        bucket_ids = np.zeros(len(data), np.uint32)
        bucket_ids[suffixes[order]] = (
            np.cumsum(is_run_start & is_duplicate, dtype=np.uint32) * is_duplicate
        )
        id_bits = int(bucket_ids.max()).bit_length()
        if sorted_depth == depth or not id_bits:
            return bucket_ids > 0
        next_depth = min(depth, sorted_depth * (64 // id_bits))
        key_offsets = [
            *range(0, next_depth - sorted_depth, sorted_depth),
            next_depth - sorted_depth,
        ]
        is_shared = bucket_ids > 0
        is_candidate = suffix_lengths >= next_depth
        for offset in key_offsets:
            is_candidate[: max(len(data) - offset, 0)] &= is_shared[offset:]
        suffixes = np.flatnonzero(is_candidate)
        keys = np.zeros(len(suffixes), np.uint64)
        for offset in key_offsets:
            keys = keys << np.uint64(id_bits) | bucket_ids[offset:][suffixes]
        sorted_depth = next_depth


def _lone_suffix_runs(batches: Iterator[pa.RecordBatch], depth: int) -> Iterator[list]:
    for block in arrays.align_batches_to_groups(
        arrays.split_batches(batches, "content", _BLOCK_BYTES), "anchor"
    ):
        data, offsets = arrays.flatten_bytes(block["content"])
        is_singleton = block["single"].to_numpy(zero_copy_only=False)
        in_singleton_stretch = np.zeros(len(data), bool)
        in_singleton_stretch[
            arrays.concat_ranges(
                offsets[:-1][is_singleton], block["suffixes"].to_numpy()[is_singleton]
            )
        ] = True
        run_bounds = np.flatnonzero(
            np.diff(
                in_singleton_stretch & ~shared_prefixes(data, offsets, depth),
                prepend=False,
            )
        )
        starts = run_bounds[::2]
        row_indices = np.searchsorted(offsets, run_bounds[::2], "right") - 1
        yield [
            block["key"].take(row_indices),
            block["start"].to_numpy()[row_indices] + starts - offsets[row_indices],
            run_bounds[1::2] - starts,
        ]


def _keyed_suffixes(batches: Iterator[pa.RecordBatch], depth: int) -> Iterator[list]:
    """Emit one row per suffix, keyed by a 128-bit hash of the q-grams covering its first ``depth`` bytes."""
    gram_offsets = [
        *range(0, depth - _ANCHOR_BYTES, _ANCHOR_BYTES),
        depth - _ANCHOR_BYTES,
    ]
    for block in arrays.split_batches(batches, "content", _BLOCK_BYTES):
        data, offsets = arrays.flatten_bytes(block["content"])
        gram_hashes = _gram_buckets(data)
        counts = block["suffixes"].to_numpy()
        suffixes = arrays.concat_ranges(offsets[:-1], counts)
        row_indices = np.repeat(np.arange(len(block)), counts)
        forward_hashes, reverse_hashes = np.zeros((2, len(suffixes)), np.uint64)
        for forward_offset, reverse_offset in zip(gram_offsets, reversed(gram_offsets)):
            forward_hashes = (
                arrays.mix64(forward_hashes) + gram_hashes[suffixes + forward_offset]
            )
            reverse_hashes = (
                arrays.mix64(reverse_hashes) + gram_hashes[suffixes + reverse_offset]
            )
        starts = arrays.concat_ranges(block["start"].to_numpy(), counts)
        yield [
            forward_hashes.view(np.int64),
            reverse_hashes.view(np.int64),
            block["key"].take(row_indices),
            starts,
            block["single"].take(row_indices),
        ]


def _covered_spans(
    runs: pa.Array, offsets: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's maximal duplicate byte ranges, derived from the suffixes outside the unique ``runs``."""
    unique_runs = runs.flatten()
    starts = (
        unique_runs.field("start").to_numpy()
        + offsets[pc.list_parent_indices(runs).to_numpy()]
    )
    short_suffix_starts = np.maximum(offsets[:-1], offsets[1:] - depth + 1)
    gap_starts = np.sort(
        np.concatenate([starts + unique_runs.field("suffixes").to_numpy(), offsets])
    )[:-1]
    gap_ends = np.sort(np.concatenate([starts, short_suffix_starts]))
    is_gap = gap_starts < gap_ends
    starts = gap_starts[is_gap]
    ends = gap_ends[is_gap] + depth - 1
    is_span_start = arrays.run_start_mask(np.searchsorted(offsets, starts, "right")) | (
        starts > np.roll(ends, 1)
    )
    return starts[is_span_start], ends[np.roll(is_span_start, -1)]


def _cut_texts(
    batches: Iterator[pa.RecordBatch], depth: int, whole_characters: bool
) -> Iterator[list]:
    for block in arrays.split_batches(batches):
        data, offsets = arrays.flatten_bytes(block["text"])
        starts, ends = _covered_spans(block["runs"], offsets, depth)
        if whole_characters:
            is_continuation_byte = np.append(data & 0xC0 == 0x80, False)
            for _ in range(3):
                starts = starts + is_continuation_byte[starts]
                ends = ends - is_continuation_byte[ends]
        span_offsets = np.searchsorted(starts, offsets)
        lengths = np.diff(
            np.column_stack([starts, ends]).ravel(), prepend=0, append=len(data)
        )
        remaining_bytes = arrays.pack_column(
            data[np.repeat(np.arange(len(lengths)) % 2 == 0, lengths)],
            offsets - arrays.lengths_to_offsets(ends - starts)[span_offsets],
        )
        doc_starts = offsets[arrays.offsets_to_row_indices(span_offsets)]
        spans = pa.StructArray.from_arrays(
            [starts - doc_starts, ends - doc_starts], ["start", "end"]
        )
        yield [
            block["rest"],
            pc.if_else(block["text"].is_valid(), remaining_bytes, None),
            arrays.list_column(spans, span_offsets),
        ]
