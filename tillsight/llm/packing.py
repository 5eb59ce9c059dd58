"""Sequence packing: concatenate all documents and split the token stream into fixed-length sequences.

The first pass tokenizes each partition and records each document's offset within it. Prefix sums over
the partition token counts convert these to global offsets, and the second pass splits the stream. Neither
pass shuffles text or tokens, and only the last sequence needs padding.
"""

import os
from collections.abc import Iterator
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm import arrays
from tillsight.llm.cluster import map_batches, stored
from tillsight.llm.corpus import sanitized_text
from tillsight.llm.tokens import encoder_for
from tillsight.operators.frames import create_small_df

_ID_BYTES = 4
_BOUNDARIES_SCHEMA = (
    "boundaries array<struct<offset: long, length: long, doc_id: long, start: long>>"
)


def tokenizer_file(name: str) -> str:
    """Return the path of a tokenizer definition in the ``TOKENIZER_DIR`` directory."""
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def cut_into_pieces(
    docs: DataFrame, tokenizer_path: str, end_id: int, sequence_length: int = 2048
) -> DataFrame:
    """Tokenize documents and split them at sequence boundaries, returning one row per piece.

    Each document is encoded as its token ids followed by ``end_id``. Output columns: ``doc_id``, ``start``
    (token offset within the document), ``length``, ``ids`` (little-endian uint32), ``doc_tokens``,
    ``sequence_id`` and ``offset`` within that sequence. Documents keep their input order. The first pass
    is materialized so that losing an executor cannot change that order.

    Every row is packed, including those with a null or duplicate ``doc_id``. Null or empty text is encoded
    as just ``end_id``; long text spans multiple sequences. Other columns are ignored. Empty input produces
    an empty result.
    """
    if sequence_length < 1:
        raise ValueError("sequence_length must be positive")
    definition = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )
    schema = "doc_id long, ids binary, doc_tokens long, part int, place long"
    tokenized_df = stored(
        map_batches(
            docs.select("doc_id", sanitized_text()),
            _tokenise,
            schema,
            definition,
            end_id,
        )
    )

    doc_start = F.col("part_begin") + F.col("place")
    doc_end = doc_start + F.col("doc_tokens")
    sequence_ids = F.sequence(
        *(
            F.call_function("div", position, F.lit(sequence_length))
            for position in (doc_start, doc_end - 1)
        )
    )
    sequence_start = F.col("sequence_id") * sequence_length
    piece_start = F.greatest(doc_start, sequence_start)
    offset_in_doc = piece_start - doc_start
    length = F.least(doc_end, sequence_start + sequence_length) - piece_start
    return (
        tokenized_df.join(F.broadcast(_partition_offsets(tokenized_df)), "part")
        .withColumn("sequence_id", F.explode(sequence_ids))
        .select(
            "doc_id",
            offset_in_doc.alias("start"),
            length.alias("length"),
            F.col("ids")
            .substr(offset_in_doc * _ID_BYTES + 1, length * _ID_BYTES)
            .alias("ids"),
            "doc_tokens",
            "sequence_id",
            (piece_start - sequence_start).alias("offset"),
        )
    )


def assemble_sequences(
    pieces: DataFrame, sequence_length: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Assemble pieces into training rows with ``sequence_id``, padded ``input_ids`` and ordered ``boundaries``."""
    boundary = F.struct("offset", "length", "doc_id", "start").alias("boundary")
    sorted_pieces = F.array_sort(F.collect_list(F.struct(boundary, "ids")))
    grouped_df = pieces.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    schema = f"sequence_id long, input_ids array<int>, {_BOUNDARIES_SCHEMA}"
    return map_batches(
        grouped_df.select("sequence_id", "pieces.ids", "pieces.boundary"),
        _pad,
        schema,
        sequence_length,
        pad_id,
    )


def _partition_offsets(tokenized_df: DataFrame) -> DataFrame:
    """Return the global starting token offset of each input partition, one row per partition."""
    token_counts = sorted(
        tokenized_df.groupBy("part").agg(F.sum("doc_tokens")).collect()
    )
    start_offsets = accumulate((count for _, count in token_counts), initial=0)
    return create_small_df(
        tokenized_df.sparkSession,
        zip((partition_id for partition_id, _ in token_counts), start_offsets),
        "part int, part_begin long",
    )


def _tokenise(
    batches: Iterator[pa.RecordBatch], definition: Broadcast, end_id: int
) -> Iterator[list]:
    # Disable tokenizer parallelism by default because Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    encode = encoder_for(definition.value)
    partition_id = TaskContext.get().partitionId()
    block_offset = 0
    for block in arrays.split_batches(batches):
        ids, offsets = encode(block["text"])
        ids = np.insert(ids, offsets[1:], end_id)
        offsets = offsets + np.arange(len(offsets))
        packed_ids = arrays.pack_column(ids.astype("<u4", copy=False), offsets)
        yield [
            block["doc_id"],
            packed_ids,
            np.diff(offsets),
            np.full(len(block), partition_id),
            block_offset + offsets[:-1],
        ]
        block_offset += offsets[-1]


def _pad(
    batches: Iterator[pa.RecordBatch], sequence_length: int, pad_id: int
) -> Iterator[list]:
    for batch in batches:
        ids, piece_offsets = arrays.unpack_column(batch["ids"].flatten(), np.int32)
        token_counts = np.diff(
            piece_offsets[
                arrays.lengths_to_offsets(batch["ids"].value_lengths().to_numpy())
            ]
        )
        padded = np.full((len(batch), sequence_length), pad_id, np.int32)
        padded[np.arange(sequence_length) < token_counts[:, None]] = ids
        input_ids = arrays.list_column(
            padded.ravel(), np.arange(len(batch) + 1) * sequence_length
        )
        yield [batch["sequence_id"], input_ids, batch["boundary"]]
